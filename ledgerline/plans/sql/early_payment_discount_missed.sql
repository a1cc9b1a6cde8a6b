WITH paid AS (
    SELECT invoice_id, coalesce(sum(amount_paid_usd) FILTER (WHERE days_to_pay <= 10), 0) AS in_window
    FROM fact_payment GROUP BY invoice_id
), j AS (
    SELECT f.invoice_id, f.vendor_id, f.amount_usd,
           p.in_window < f.amount_usd - round(f.amount_usd * 0.02, 2) AS late
    FROM fact_invoice f JOIN dim_vendor v ON f.vendor_key = v.vendor_key
    JOIN paid p ON p.invoice_id = f.invoice_id
    WHERE v.payment_terms = '2/10 NET30'
)
SELECT j.vendor_id, c.vendor_name, count(*) AS paid_invoices,
       count(*) FILTER (WHERE NOT late) AS paid_within_window,
       count(*) FILTER (WHERE late) AS paid_after_window,
       CAST(coalesce(sum(round(amount_usd * 0.02, 2)) FILTER (WHERE late), 0) AS DECIMAL(25,2)) AS discount_forgone_usd
FROM j LEFT JOIN current_vendor c USING (vendor_id)
GROUP BY j.vendor_id, c.vendor_name
ORDER BY discount_forgone_usd DESC, j.vendor_id
