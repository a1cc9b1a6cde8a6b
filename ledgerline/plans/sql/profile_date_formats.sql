WITH vals AS (
    SELECT 'vendor_snapshots' AS table_name, 'creation_date' AS column_name, creation_date AS v FROM vendor_snapshots
    UNION ALL SELECT 'vendor_snapshots', 'last_update_date', last_update_date FROM vendor_snapshots
    UNION ALL SELECT 'purchase_orders', 'po_date', po_date FROM purchase_orders
    UNION ALL SELECT 'purchase_orders', 'goods_receipt_date', goods_receipt_date FROM purchase_orders
    UNION ALL SELECT 'invoices', 'invoice_date', invoice_date FROM invoices
    UNION ALL SELECT 'invoices', 'due_date', due_date FROM invoices
    UNION ALL SELECT 'payments', 'payment_date', payment_date FROM payments
), classed AS (
    SELECT table_name, column_name,
        CASE WHEN v IS NULL OR trim(v) = '' THEN 'null'
             WHEN try_strptime(trim(v), '%Y-%m-%d') IS NOT NULL THEN 'iso'
             WHEN try_strptime(trim(v), '%m/%d/%Y') IS NOT NULL THEN 'us'
             WHEN try_strptime(trim(v), '%d-%b-%Y') IS NOT NULL THEN 'mon'
             ELSE 'unparseable' END AS cls
    FROM vals
)
SELECT table_name, column_name, count(*) FILTER (WHERE cls = 'iso') AS iso_count,
       count(*) FILTER (WHERE cls = 'us') AS us_count, count(*) FILTER (WHERE cls = 'mon') AS mon_count,
       count(*) FILTER (WHERE cls = 'unparseable') AS unparseable_count,
       count(*) FILTER (WHERE cls = 'null') AS null_count
FROM classed GROUP BY table_name, column_name
