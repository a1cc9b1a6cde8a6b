WITH per_name AS (
    SELECT v.vendor_name, CAST(sum(f.amount_usd) AS DECIMAL(25,2)) AS total_invoiced
    FROM fact_invoice f JOIN dim_vendor v ON f.vendor_key = v.vendor_key
    GROUP BY v.vendor_name
)
SELECT vendor_name, total_invoiced,
       CAST(sum(total_invoiced) OVER (ORDER BY total_invoiced DESC
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
       / CAST(sum(total_invoiced) OVER () AS DOUBLE) AS cumulative_spend_pct
FROM per_name
