SELECT aging_bucket, bucket_sort_order, count(*) AS invoice_count,
       CAST(sum(amount_usd) AS DECIMAL(25,2)) AS outstanding_usd,
       CAST(round(CAST(sum(amount_usd) AS DECIMAL(38,6)) * 100 / sum(sum(amount_usd)) OVER (), 2) AS DECIMAL(5,2)) AS pct_of_outstanding,
       CAST(round(CAST(sum(days_overdue) AS DECIMAL(38,6)) / count(*), 0) AS DECIMAL(12,0)) AS avg_days_overdue,
       CAST(max(days_overdue) AS INTEGER) AS max_days_overdue,
       count(*) FILTER (WHERE is_non_po_spend) AS non_po_invoices
FROM (
    SELECT *, CASE WHEN days_overdue <= 0 THEN 'Not Due' WHEN days_overdue <= 30 THEN '0-30 Days'
                   WHEN days_overdue <= 60 THEN '31-60 Days' WHEN days_overdue <= 90 THEN '61-90 Days'
                   ELSE '90+ Days' END AS aging_bucket,
              CASE WHEN days_overdue <= 0 THEN 1 WHEN days_overdue <= 30 THEN 2
                   WHEN days_overdue <= 60 THEN 3 WHEN days_overdue <= 90 THEN 4 ELSE 5 END AS bucket_sort_order
    FROM (SELECT *, CAST(DATE '2026-03-31' - due_date AS INTEGER) AS days_overdue
          FROM fact_invoice WHERE status = 'Unpaid')
)
GROUP BY aging_bucket, bucket_sort_order
ORDER BY bucket_sort_order
