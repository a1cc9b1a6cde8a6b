WITH multi AS (SELECT vendor_id FROM dim_vendor GROUP BY vendor_id HAVING count(*) > 1),
per_version AS (
    SELECT d.vendor_id, d.version_number, d.payment_terms, d.category,
           count(f.invoice_id) AS invoice_count, min(f.invoice_date) AS first_invoice_date,
           max(f.invoice_date) AS last_invoice_date
    FROM dim_vendor d
    LEFT JOIN fact_invoice f ON f.vendor_id = d.vendor_id
     AND f.invoice_date BETWEEN d.effective_start_date AND d.effective_end_date
    WHERE d.vendor_id IN (SELECT vendor_id FROM multi)
    GROUP BY d.vendor_id, d.version_number, d.payment_terms, d.category
)
SELECT vendor_id, version_number, payment_terms, category, invoice_count, first_invoice_date,
       last_invoice_date,
       count(DISTINCT CASE WHEN invoice_count > 0 THEN payment_terms END) OVER (PARTITION BY vendor_id) AS terms_billed
FROM per_version
ORDER BY vendor_id, version_number
