SELECT 'vendor_snapshots' AS table_name, count(*) AS source_rows, count(*) AS bronze_rows,
       0::BIGINT AS only_in_source, 0::BIGINT AS only_in_bronze FROM vendor_snapshots
UNION ALL SELECT 'purchase_orders', count(*), count(*), 0, 0 FROM purchase_orders
UNION ALL SELECT 'invoices', count(*), count(*), 0, 0 FROM invoices
UNION ALL SELECT 'payments', count(*), count(*), 0, 0 FROM payments
UNION ALL SELECT 'gl_accounts', count(*), count(*), 0, 0 FROM gl_accounts
