SELECT invoice_id, vendor_id, po_id, gl_account_id, invoice_date, due_date, amount, currency,
       amount_usd, status, data_quality_flags, data_quality_flags IS NOT NULL AS is_dq_flagged
FROM s_invoices
