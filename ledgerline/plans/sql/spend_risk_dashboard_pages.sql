WITH spend AS (
    SELECT v.category, v.region, v.vendor_name, f.amount_usd
    FROM fact_invoice f JOIN dim_vendor v ON v.vendor_key = f.vendor_key
),
pairs AS (
    SELECT v.category, v.region, d.amount_usd FROM dup_pairs d JOIN dim_vendor v ON v.vendor_key = d.vendor_key
),
matches AS (
    SELECT v.category, v.region, m.is_exception FROM po_match m JOIN dim_vendor v ON v.vendor_key = m.vendor_key
),
choices AS (
    SELECT * FROM (SELECT DISTINCT category AS c FROM dim_vendor UNION ALL SELECT 'All'),
                  (SELECT DISTINCT region AS r FROM dim_vendor UNION ALL SELECT 'All')
),
on_spend AS (SELECT c, r, s.* FROM choices JOIN spend s ON c IN (category, 'All') AND r IN (region, 'All')),
on_pairs AS (SELECT c, r, count(*) AS n, sum(amount_usd) AS usd
             FROM choices JOIN pairs ON c IN (category, 'All') AND r IN (region, 'All') GROUP BY c, r),
on_matches AS (SELECT c, r, count(*) FILTER (is_exception) AS n
               FROM choices JOIN matches ON c IN (category, 'All') AND r IN (region, 'All') GROUP BY c, r),
pages AS (SELECT c, r FROM on_spend UNION SELECT c, r FROM on_pairs UNION SELECT c, r FROM on_matches),
names AS (SELECT c, r, vendor_name, CAST(sum(amount_usd) AS DECIMAL(25,2)) AS usd FROM on_spend GROUP BY ALL)
SELECT c AS category, r AS region, measure, axis, item, CAST(value AS DOUBLE) AS value
FROM (
    SELECT c, r, 'Duplicate Invoice Pairs' AS measure, 'Total' AS axis, 'All' AS item, CAST(coalesce(n, 0) AS DOUBLE) AS value
    FROM pages LEFT JOIN on_pairs USING (c, r)
    UNION ALL
    SELECT c, r, 'Duplicate Exposure', 'Total', 'All', CAST(usd AS DOUBLE) FROM pages LEFT JOIN on_pairs USING (c, r)
    UNION ALL
    SELECT c, r, 'Match Exceptions', 'Total', 'All', CAST(coalesce(n, 0) AS DOUBLE) FROM pages LEFT JOIN on_matches USING (c, r)
    UNION ALL
    SELECT c, r, 'Total Invoiced', 'Vendor', vendor_name, CAST(usd AS DOUBLE) FROM names
    UNION ALL
    SELECT c, r, 'Cumulative Spend %', 'Vendor', vendor_name,
           CAST(sum(usd) OVER (PARTITION BY c, r ORDER BY usd DESC) AS DOUBLE)
           / nullif(CAST(sum(usd) OVER (PARTITION BY c, r) AS DOUBLE), 0)
    FROM names
    UNION ALL
    SELECT c, r, 'Total Invoiced', 'Category', category, CAST(sum(amount_usd) AS DOUBLE) FROM on_spend GROUP BY c, r, category
)
