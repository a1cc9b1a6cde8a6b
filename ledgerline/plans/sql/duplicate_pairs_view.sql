SELECT d.invoice_1, d.invoice_2, d.vendor_id, d.vendor_key, v.vendor_name, v.category, v.region,
       d.amount, d.currency, d.amount_usd AS exposure_usd, d.invoice_1_date, d.invoice_2_date,
       d.invoice_date_key, d.days_apart, d.invoice_1_status, d.invoice_2_status,
       CASE WHEN d.invoice_1_status = 'Paid' AND d.invoice_2_status = 'Paid' THEN 'Both paid - recover'
            WHEN d.invoice_1_status = 'Paid' OR d.invoice_2_status = 'Paid' THEN 'One paid - hold second'
            ELSE 'Neither paid - block' END AS recommended_action
FROM dup_pairs d LEFT JOIN dim_vendor v ON d.vendor_key = v.vendor_key
