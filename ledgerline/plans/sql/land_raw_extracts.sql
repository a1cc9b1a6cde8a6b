SELECT 'vendor_snapshots' AS table_name, count(*) AS rows_landed FROM vendor_snapshots
UNION ALL SELECT 'purchase_orders', count(*) FROM purchase_orders
UNION ALL SELECT 'invoices', count(*) FROM invoices
UNION ALL SELECT 'payments', count(*) FROM payments
UNION ALL SELECT 'gl_accounts', count(*) FROM gl_accounts
UNION ALL SELECT 'fx_rates', count(*) FROM fx_rates
UNION ALL SELECT 'dept_budgets', count(*) FROM dept_budgets
