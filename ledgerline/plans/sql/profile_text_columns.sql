WITH vals AS (
    SELECT 'vendor_snapshots' AS table_name, 'category' AS column_name, nullif(category, '') AS v,
        CASE upper(trim(category)) WHEN 'RAW MATERIALS' THEN 'Raw Materials' WHEN 'IT SERVICES' THEN 'IT Services'
            WHEN 'LOGISTICS' THEN 'Logistics' WHEN 'OFFICE SUPPLIES' THEN 'Office Supplies'
            WHEN 'CONSULTING' THEN 'Consulting' ELSE 'Unknown' END AS c
    FROM vendor_snapshots
    UNION ALL SELECT 'vendor_snapshots', 'region', nullif(region, ''),
        CASE upper(trim(region)) WHEN 'NORTH AMERICA' THEN 'North America' WHEN 'EMEA' THEN 'EMEA'
            WHEN 'APAC' THEN 'APAC' WHEN 'LATAM' THEN 'LATAM' ELSE 'Unknown' END
    FROM vendor_snapshots
    UNION ALL SELECT 'vendor_snapshots', 'payment_terms', nullif(payment_terms, ''),
        coalesce(nullif(upper(trim(payment_terms)), ''), 'Unknown') FROM vendor_snapshots
    UNION ALL SELECT 'vendor_snapshots', 'currency', nullif(currency, ''), upper(trim(currency)) FROM vendor_snapshots
    UNION ALL SELECT 'purchase_orders', 'currency', nullif(currency, ''), upper(trim(currency)) FROM purchase_orders
    UNION ALL SELECT 'purchase_orders', 'po_status', nullif(po_status, ''),
        CASE upper(trim(po_status)) WHEN 'OPEN' THEN 'Open' WHEN 'CLOSED' THEN 'Closed'
            WHEN 'CANCELLED' THEN 'Cancelled' WHEN 'PARTIALLY RECEIVED' THEN 'Partially Received'
            ELSE 'Unknown' END
    FROM purchase_orders
    UNION ALL SELECT 'invoices', 'currency', nullif(currency, ''), upper(trim(currency)) FROM invoices
    UNION ALL SELECT 'invoices', 'status', nullif(status, ''),
        CASE upper(trim(status)) WHEN 'PAID' THEN 'Paid' WHEN 'UNPAID' THEN 'Unpaid' ELSE 'Unknown' END
    FROM invoices
    UNION ALL SELECT 'payments', 'currency', nullif(currency, ''), upper(trim(currency)) FROM payments
    UNION ALL SELECT 'payments', 'payment_method', nullif(payment_method, ''),
        CASE upper(trim(payment_method)) WHEN 'ACH' THEN 'ACH' WHEN 'WIRE TRANSFER' THEN 'Wire Transfer'
            WHEN 'CHECK' THEN 'Check' WHEN 'CORPORATE CARD' THEN 'Corporate Card' ELSE 'Unknown' END
    FROM payments
)
SELECT table_name, column_name, count(DISTINCT v) AS raw_variants, count(DISTINCT c) AS canonical_values,
       count(*) FILTER (WHERE v <> regexp_replace(v, '^\s+|\s+$', '', 'g')) AS untrimmed,
       count(*) FILTER (WHERE v IS NULL) AS null_count,
       count(*) FILTER (WHERE v IS NOT NULL AND trim(v) = '') AS blank_count,
       count(*) FILTER (WHERE v IS NOT NULL AND c = 'Unknown') AS off_vocabulary
FROM vals GROUP BY table_name, column_name
