WITH spend AS (
    SELECT vendor_id, CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_spend_usd,
        CAST(sum(amount_usd) FILTER (WHERE status = 'Unpaid') AS DECIMAL(25,2)) AS outstanding_usd,
        CAST(sum(amount_usd) FILTER (WHERE status = 'Unpaid' AND due_date < DATE '2026-03-31') AS DECIMAL(25,2)) AS overdue_usd
    FROM fact_invoice GROUP BY vendor_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY total_spend_usd DESC, vendor_id) AS INTEGER) AS spend_rank FROM spend
), dpo AS (
    SELECT f.vendor_id,
        CAST(round(CAST(sum(p.days_to_pay) - sum(f.term_days) AS DECIMAL(38,6)) / count(*), 1) AS DECIMAL(12,1)) AS avg_days_beyond_terms
    FROM fact_payment p JOIN fact_invoice f ON p.invoice_id = f.invoice_id GROUP BY f.vendor_id
), dups AS (
    SELECT vendor_id, count(*) AS duplicate_pairs, CAST(sum(amount_usd) AS DECIMAL(25,2)) AS duplicate_exposure_usd
    FROM dup_pairs GROUP BY vendor_id
), exc AS (
    SELECT vendor_id, count(*) AS match_exceptions FROM po_match WHERE is_exception GROUP BY vendor_id
)
SELECT r.vendor_id, c.vendor_name, r.total_spend_usd, r.spend_rank, d.avg_days_beyond_terms,
       r.outstanding_usd, r.overdue_usd, coalesce(u.duplicate_pairs, 0) AS duplicate_pairs,
       u.duplicate_exposure_usd, coalesce(e.match_exceptions, 0) AS match_exceptions
FROM ranked r
LEFT JOIN dpo d USING (vendor_id) LEFT JOIN dups u USING (vendor_id) LEFT JOIN exc e USING (vendor_id)
LEFT JOIN current_vendor c USING (vendor_id)
