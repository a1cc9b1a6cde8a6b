SELECT v.region, v.category,
       CASE WHEN DATE '2026-03-31' - f.due_date <= 0 THEN 'Not Due'
            WHEN DATE '2026-03-31' - f.due_date <= 30 THEN '0-30 Days'
            WHEN DATE '2026-03-31' - f.due_date <= 60 THEN '31-60 Days'
            WHEN DATE '2026-03-31' - f.due_date <= 90 THEN '61-90 Days' ELSE '90+ Days' END AS aging_bucket,
       CAST(sum(f.amount_usd) AS DECIMAL(25,2)) AS outstanding_usd, count(*) AS invoice_count
FROM fact_invoice f JOIN dim_vendor v ON f.vendor_key = v.vendor_key
WHERE f.status = 'Unpaid'
GROUP BY 1, 2, 3
