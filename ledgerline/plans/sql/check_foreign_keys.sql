SELECT 'invoice_vendor' AS relationship, count(*) AS child_rows,
       count(*) FILTER (WHERE vendor_id NOT IN (SELECT vendor_id FROM s_vendors)) AS orphan_rows
FROM s_invoices
UNION ALL
SELECT 'invoice_po', count(*), count(*) FILTER (WHERE po_id NOT IN (SELECT po_id FROM s_purchase_orders))
FROM s_invoices WHERE po_id IS NOT NULL
UNION ALL
SELECT 'invoice_account', count(*), count(*) FILTER (WHERE gl_account_id NOT IN (SELECT account_id FROM s_gl_accounts))
FROM s_invoices
UNION ALL
SELECT 'po_vendor', count(*), count(*) FILTER (WHERE vendor_id NOT IN (SELECT vendor_id FROM s_vendors))
FROM s_purchase_orders
UNION ALL
SELECT 'payment_invoice', count(*), count(*) FILTER (WHERE invoice_id NOT IN (SELECT invoice_id FROM s_invoices))
FROM s_payments
UNION ALL
SELECT 'fact_vendor_key', count(*), count(*) FILTER (WHERE vendor_key NOT IN (SELECT vendor_key FROM dim_vendor))
FROM (SELECT vendor_key FROM fact_purchase_order UNION ALL SELECT vendor_key FROM fact_invoice
      UNION ALL SELECT vendor_key FROM fact_payment)
UNION ALL
SELECT 'fact_account_key', count(*), count(*) FILTER (WHERE account_key NOT IN (SELECT account_key FROM dim_gl_account))
FROM fact_invoice WHERE account_key IS NOT NULL
