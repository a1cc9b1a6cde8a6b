WITH actuals AS (
    SELECT a.department, sum(f.amount_usd) AS actual
    FROM fact_invoice f JOIN dim_gl_account a ON f.account_key = a.account_key
    GROUP BY a.department
), rows_ AS (
    SELECT b.department, CAST(b.budget_usd AS DECIMAL(25,2)) AS budget,
           CAST(coalesce(x.actual, 0) AS DECIMAL(25,2)) AS actual
    FROM dept_budgets b LEFT JOIN actuals x ON b.department = x.department
), with_total AS (
    SELECT * FROM rows_
    UNION ALL
    SELECT 'Total', CAST(sum(budget) AS DECIMAL(25,2)), CAST(sum(actual) AS DECIMAL(25,2)) FROM rows_
)
SELECT department, budget, actual, CAST(actual - budget AS DECIMAL(26,2)) AS variance,
       CAST(CASE WHEN budget = 0 THEN 0
                 ELSE round(CAST(actual - budget AS DECIMAL(38,10)) / budget, 6) END AS DECIMAL(18,6)) AS variance_pct,
       actual - budget > 0 AS over_budget
FROM with_total
