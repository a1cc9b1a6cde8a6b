SELECT f.vendor_id, c.vendor_name, c.category, c.region, count(*) AS invoices_paid,
       CAST(sum(f.amount_usd) AS DECIMAL(25,2)) AS total_paid_usd,
       CAST(round(CAST(sum(p.days_to_pay) AS DECIMAL(38,6)) / count(*), 1) AS DECIMAL(12,1)) AS avg_dpo_days,
       CAST(round(CAST(sum(f.term_days) AS DECIMAL(38,6)) / count(*), 1) AS DECIMAL(12,1)) AS avg_agreed_terms_days,
       CAST(round(CAST(sum(p.days_to_pay) - sum(f.term_days) AS DECIMAL(38,6)) / count(*), 1) AS DECIMAL(12,1)) AS avg_days_beyond_terms,
       count(*) FILTER (WHERE p.days_late > 0) AS late_payments,
       CAST(round(CAST(count(*) FILTER (WHERE p.days_late > 0) AS DECIMAL(38,6)) * 100 / count(*), 1) AS DECIMAL(5,1)) AS pct_paid_late,
       CAST(max(p.days_late) AS INTEGER) AS worst_days_late
FROM fact_payment p JOIN fact_invoice f ON p.invoice_id = f.invoice_id
LEFT JOIN current_vendor c ON f.vendor_id = c.vendor_id
GROUP BY f.vendor_id, c.vendor_name, c.category, c.region
ORDER BY avg_days_beyond_terms DESC, avg_dpo_days DESC, f.vendor_id
