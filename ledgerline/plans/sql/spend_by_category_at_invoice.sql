SELECT v.category, CAST(sum(f.amount_usd) AS DECIMAL(25,2)) AS total_invoiced, count(*) AS invoice_count
FROM fact_invoice f JOIN dim_vendor v ON f.vendor_key = v.vendor_key
GROUP BY v.category
