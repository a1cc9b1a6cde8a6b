SELECT m.po_id, m.vendor_key, m.vendor_id, v.vendor_name, v.category, v.region, m.po_date,
       m.po_date_key, m.po_status, m.po_amount, m.po_amount_usd, m.currency, m.goods_receipt_date,
       m.invoice_count, m.total_invoiced, m.total_invoiced_usd, m.invoice_ids, m.variance_amount,
       m.pct_variance,
       CASE WHEN m.goods_receipt_date IS NULL THEN 'No goods receipt' ELSE 'Received' END AS receipt_status,
       CASE WHEN m.po_amount = 0 THEN 'Cannot assess' WHEN m.is_exception THEN 'Exception - Review'
            ELSE 'Matched' END AS match_status,
       CASE WHEN m.po_amount = 0 THEN 'Unassessable' WHEN m.over_exact THEN 'Over-billed'
            WHEN m.under_exact THEN 'Under-billed' ELSE 'Within tolerance' END AS exception_type
FROM po_match m LEFT JOIN dim_vendor v ON m.vendor_key = v.vendor_key
