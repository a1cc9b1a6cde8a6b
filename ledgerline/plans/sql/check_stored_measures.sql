SELECT count(*) AS payments,
       count(*) FILTER (WHERE p.days_to_pay IS DISTINCT FROM CAST(p.payment_date - f.invoice_date AS INTEGER)) AS days_to_pay_mismatch,
       count(*) FILTER (WHERE p.days_late IS DISTINCT FROM CAST(greatest(p.payment_date - f.due_date, 0) AS INTEGER)) AS days_late_mismatch,
       CAST(round(CAST(sum(p.days_to_pay) AS DECIMAL(38,6)) / count(p.days_to_pay), 2) AS DECIMAL(12,2)) AS avg_dpo,
       count(*) FILTER (WHERE p.is_late) AS late_count
FROM fact_payment p LEFT JOIN fact_invoice f ON p.invoice_id = f.invoice_id
