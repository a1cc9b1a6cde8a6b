SELECT CAST(row_number() OVER (ORDER BY vendor_id) AS BIGINT) AS vendor_key, vendor_id, vendor_name,
       category, region, payment_terms, payment_terms_days, currency,
       creation_date AS effective_start_date, DATE '9999-12-31' AS effective_end_date, true AS is_current,
       1 AS version_number, creation_date AS source_creation_date, last_update_date AS source_last_update,
       data_quality_flags
FROM s_vendors WHERE snapshot_no = (SELECT min(snapshot_no) FROM s_vendors)
