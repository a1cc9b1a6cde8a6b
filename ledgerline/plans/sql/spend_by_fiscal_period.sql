WITH inv AS (
    SELECT CAST(year(invoice_date) + CASE WHEN month(invoice_date) >= 4 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
           CAST(CASE WHEN month(invoice_date) >= 4 THEN month(invoice_date) - 3 ELSE month(invoice_date) + 9 END AS INTEGER) AS fiscal_period,
           CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_invoiced, count(*) AS invoice_count
    FROM fact_invoice GROUP BY 1, 2
), pay AS (
    SELECT CAST(year(payment_date) + CASE WHEN month(payment_date) >= 4 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
           CAST(CASE WHEN month(payment_date) >= 4 THEN month(payment_date) - 3 ELSE month(payment_date) + 9 END AS INTEGER) AS fiscal_period,
           CAST(sum(amount_paid_usd) AS DECIMAL(25,2)) AS total_paid, count(*) AS payment_count
    FROM fact_payment GROUP BY 1, 2
)
SELECT coalesce(i.fiscal_year, p.fiscal_year) AS fiscal_year,
       coalesce(i.fiscal_period, p.fiscal_period) AS fiscal_period,
       i.total_invoiced, coalesce(i.invoice_count, 0) AS invoice_count,
       p.total_paid, coalesce(p.payment_count, 0) AS payment_count
FROM inv i FULL OUTER JOIN pay p ON i.fiscal_year = p.fiscal_year AND i.fiscal_period = p.fiscal_period
