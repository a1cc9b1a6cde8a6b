WITH paid AS (
    SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
           CAST(sum(amount_paid_usd) AS DECIMAL(25,2)) AS total_paid
    FROM fact_payment GROUP BY 1
), months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series((SELECT min(month) FROM paid), (SELECT max(month) FROM paid), INTERVAL 1 MONTH) t(m)
)
SELECT m.month, p.total_paid, pr.total_paid AS prior_paid,
       CASE WHEN pr.total_paid <> 0 THEN CAST(p.total_paid - pr.total_paid AS DOUBLE) / CAST(pr.total_paid AS DOUBLE) END AS paid_mom_pct
FROM months m LEFT JOIN paid p ON p.month = m.month
LEFT JOIN paid pr ON pr.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
ORDER BY m.month
