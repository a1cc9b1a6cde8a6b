WITH pairs AS (
    SELECT a.department, a.cost_center,
           CAST(coalesce(sum(f.amount_usd), 0) AS DECIMAL(25,2)) AS spend_usd
    FROM dim_gl_account a LEFT JOIN fact_invoice f ON f.account_key = a.account_key
    GROUP BY a.department, a.cost_center
)
SELECT department, cost_center, false AS is_total, spend_usd FROM pairs
UNION ALL
SELECT 'Total', NULL, true, CAST(sum(spend_usd) AS DECIMAL(25,2)) FROM pairs
