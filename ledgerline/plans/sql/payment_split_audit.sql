SELECT p.invoice_id, f.vendor_id, f.currency, p.payments, f.amount, p.paid_total,
       CAST(f.amount - p.paid_total AS DECIMAL(26,2)) AS unpaid_gap,
       p.first_payment_date, p.last_payment_date
FROM (SELECT invoice_id, count(*) AS payments, CAST(sum(amount_paid) AS DECIMAL(25,2)) AS paid_total,
             min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date
      FROM fact_payment GROUP BY invoice_id HAVING count(*) > 1) p
JOIN fact_invoice f ON f.invoice_id = p.invoice_id
