WITH facts AS (
    SELECT 'fact_purchase_order' AS fact, po_id AS id, vendor_id, vendor_key, po_date AS d FROM fact_purchase_order
    UNION ALL SELECT 'fact_invoice', invoice_id, vendor_id, vendor_key, invoice_date FROM fact_invoice
    UNION ALL SELECT 'fact_payment', p.payment_id, p.vendor_id, p.vendor_key, i.invoice_date
    FROM fact_payment p LEFT JOIN fact_invoice i ON p.invoice_id = i.invoice_id
), matched AS (
    SELECT f.fact, f.id, f.vendor_key, count(d.vendor_key) AS matches, min(d.vendor_key) AS match_key
    FROM facts f LEFT JOIN dim_vendor d ON f.vendor_id = d.vendor_id
     AND f.d BETWEEN d.effective_start_date AND d.effective_end_date
    GROUP BY f.fact, f.id, f.vendor_key
)
SELECT m.fact, count(*) AS fact_rows, count(*) FILTER (WHERE matches = 0) AS no_version,
       count(*) FILTER (WHERE matches > 1) AS many_versions,
       count(*) FILTER (WHERE matches = 1 AND m.vendor_key IS DISTINCT FROM match_key) AS key_mismatch,
       count(*) FILTER (WHERE NOT v.is_current) AS historical
FROM matched m LEFT JOIN dim_vendor v ON m.vendor_key = v.vendor_key
GROUP BY m.fact
