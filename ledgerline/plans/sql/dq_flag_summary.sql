WITH flagged AS (
    SELECT 'vendor_snapshots' AS table_name, data_quality_flags FROM s_vendors
    UNION ALL SELECT 'purchase_orders', data_quality_flags FROM s_purchase_orders
    UNION ALL SELECT 'invoices', data_quality_flags FROM s_invoices
    UNION ALL SELECT 'payments', data_quality_flags FROM s_payments
), totals AS (SELECT table_name, count(*) AS n FROM flagged GROUP BY table_name),
codes AS (
    SELECT table_name, unnest(string_split(data_quality_flags, ',')) AS flag
    FROM flagged WHERE data_quality_flags IS NOT NULL
)
SELECT c.table_name, c.flag, count(*) AS flagged_rows,
       CAST(round(CAST(count(*) AS DECIMAL(38,10)) / t.n, 4) AS DECIMAL(8,4)) AS share
FROM codes c JOIN totals t USING (table_name)
GROUP BY c.table_name, c.flag, t.n
