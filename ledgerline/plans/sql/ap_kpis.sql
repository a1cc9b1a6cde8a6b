SELECT i.total_outstanding, i.total_overdue,
       CASE WHEN i.total_outstanding <> 0 THEN CAST(i.total_overdue AS DOUBLE) / CAST(i.total_outstanding AS DOUBLE) END AS pct_overdue,
       p.avg_dpo, i.overdue_invoice_count
FROM (SELECT CAST(sum(amount_usd) FILTER (WHERE status = 'Unpaid') AS DECIMAL(25,2)) AS total_outstanding,
             CAST(sum(amount_usd) FILTER (WHERE status = 'Unpaid' AND due_date < DATE '2026-03-31') AS DECIMAL(25,2)) AS total_overdue,
             count(*) FILTER (WHERE status = 'Unpaid' AND due_date < DATE '2026-03-31') AS overdue_invoice_count
      FROM fact_invoice) i,
     (SELECT avg(days_to_pay) AS avg_dpo FROM fact_payment) p
