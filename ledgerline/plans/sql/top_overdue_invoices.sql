SELECT f.invoice_id, f.vendor_id, v.vendor_name, f.due_date,
       CAST(DATE '2026-03-31' - f.due_date AS INTEGER) AS days_overdue,
       CASE WHEN DATE '2026-03-31' - f.due_date <= 30 THEN '0-30 Days'
            WHEN DATE '2026-03-31' - f.due_date <= 60 THEN '31-60 Days'
            WHEN DATE '2026-03-31' - f.due_date <= 90 THEN '61-90 Days' ELSE '90+ Days' END AS aging_bucket,
       f.amount_usd
FROM fact_invoice f JOIN dim_vendor v ON f.vendor_key = v.vendor_key
WHERE f.status = 'Unpaid' AND f.due_date < DATE '2026-03-31'
ORDER BY days_overdue DESC, f.invoice_id
LIMIT 10
