SELECT snapshot_no, vendor_id, vendor_name, category, region, payment_terms, payment_terms_days,
       currency, creation_date, last_update_date, data_quality_flags, is_dq_flagged
FROM s_vendors_f
