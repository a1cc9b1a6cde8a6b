WITH inv AS (
    SELECT v.category, CAST(date_trunc('month', f.invoice_date) AS DATE) AS month,
           CAST(sum(f.amount_usd) AS DECIMAL(25,2)) AS total_invoiced, count(*) AS invoice_count,
           CAST(sum(f.amount_usd) FILTER (WHERE f.status = 'Unpaid') AS DECIMAL(25,2)) AS total_outstanding,
           CAST(sum(f.amount_usd) FILTER (WHERE f.status = 'Unpaid' AND f.due_date < DATE '2026-03-31') AS DECIMAL(25,2)) AS total_overdue,
           count(*) FILTER (WHERE f.status = 'Unpaid' AND f.due_date < DATE '2026-03-31') AS overdue_invoice_count
    FROM fact_invoice f JOIN dim_vendor v ON f.vendor_key = v.vendor_key GROUP BY 1, 2
), pay AS (
    SELECT v.category, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
           CAST(sum(p.amount_paid_usd) AS DECIMAL(25,2)) AS total_paid, avg(p.days_to_pay) AS avg_dpo
    FROM fact_payment p JOIN dim_vendor v ON p.vendor_key = v.vendor_key GROUP BY 1, 2
)
SELECT coalesce(i.category, p.category) AS category, coalesce(i.month, p.month) AS month,
       i.total_invoiced, coalesce(i.invoice_count, 0) AS invoice_count, i.total_outstanding,
       i.total_overdue, coalesce(i.overdue_invoice_count, 0) AS overdue_invoice_count,
       CASE WHEN i.total_outstanding <> 0 THEN CAST(i.total_overdue AS DOUBLE) / CAST(i.total_outstanding AS DOUBLE) END AS pct_overdue,
       p.total_paid, p.avg_dpo
FROM inv i FULL OUTER JOIN pay p ON i.category = p.category AND i.month = p.month
