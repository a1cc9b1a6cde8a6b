SELECT po_id, vendor_id, po_date, po_amount, currency, po_amount_usd, goods_receipt_date, po_status,
       data_quality_flags, data_quality_flags IS NOT NULL AS is_dq_flagged
FROM s_purchase_orders
