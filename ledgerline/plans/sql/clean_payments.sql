SELECT payment_id, invoice_id, payment_date, amount_paid, currency, amount_paid_usd, payment_method,
       data_quality_flags, data_quality_flags IS NOT NULL AS is_dq_flagged
FROM s_payments
