SELECT d.invoice_1, d.invoice_2, d.vendor_id, c.vendor_name, d.amount, d.currency,
       d.amount_usd AS potential_duplicate_amount_usd, d.invoice_1_date, d.invoice_2_date, d.days_apart,
       d.invoice_1_po, d.invoice_2_po, d.invoice_1_status, d.invoice_2_status,
       CASE WHEN d.invoice_1_status = 'Paid' AND d.invoice_2_status = 'Paid' THEN 'BOTH PAID - recover overpayment'
            WHEN d.invoice_1_status = 'Paid' OR d.invoice_2_status = 'Paid' THEN 'ONE PAID - hold the second'
            ELSE 'NEITHER PAID - block before payment run' END AS recommended_action
FROM dup_pairs d LEFT JOIN current_vendor c ON d.vendor_id = c.vendor_id
ORDER BY potential_duplicate_amount_usd DESC, invoice_1, invoice_2
