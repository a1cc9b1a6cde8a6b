SELECT a.invoice_id AS invoice_1, b.invoice_id AS invoice_2, a.vendor_id, a.amount,
       a.invoice_date AS invoice_1_date, b.invoice_date AS invoice_2_date,
       CAST(abs(b.invoice_date - a.invoice_date) AS INTEGER) AS days_apart
FROM s_invoices a JOIN s_invoices b
  ON a.vendor_id = b.vendor_id AND a.amount = b.amount AND a.invoice_id < b.invoice_id
 AND abs(b.invoice_date - a.invoice_date) <= 3
