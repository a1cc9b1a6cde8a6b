SELECT f.vendor_id, CAST(date_trunc('month', f.invoice_date) AS DATE) AS month, count(*) AS invoices,
       count(*) FILTER (WHERE f.term_days <> v.payment_terms_days) AS drifted_invoices,
       CAST(round(CAST(sum(f.term_days - v.payment_terms_days) FILTER (WHERE f.term_days <> v.payment_terms_days) AS DECIMAL(38,6))
                  / nullif(count(*) FILTER (WHERE f.term_days <> v.payment_terms_days), 0), 1) AS DECIMAL(12,1)) AS avg_drift_days
FROM fact_invoice f JOIN dim_vendor v ON f.vendor_key = v.vendor_key
WHERE v.payment_terms_days IS NOT NULL
GROUP BY 1, 2
