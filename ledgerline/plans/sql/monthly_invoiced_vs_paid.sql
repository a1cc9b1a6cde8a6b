SELECT coalesce(i.month, p.month) AS month, i.total_invoiced, p.total_paid
FROM (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month,
             CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_invoiced
      FROM fact_invoice GROUP BY 1) i
FULL OUTER JOIN (SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
                        CAST(sum(amount_paid_usd) AS DECIMAL(25,2)) AS total_paid
                 FROM fact_payment GROUP BY 1) p ON i.month = p.month
ORDER BY month
