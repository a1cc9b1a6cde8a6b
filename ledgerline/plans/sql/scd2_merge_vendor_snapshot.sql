WITH two AS (
    SELECT * FROM s_vendors
    WHERE snapshot_no IN (SELECT DISTINCT snapshot_no FROM s_vendors ORDER BY snapshot_no LIMIT 2)
), m_steps AS (
    SELECT *, lag(snapshot_no) OVER w AS prev_snapshot, lag(category) OVER w AS prev_category,
        lag(payment_terms) OVER w AS prev_terms
    FROM two WINDOW w AS (PARTITION BY vendor_id ORDER BY snapshot_no)
), m_versions AS (
    SELECT *, CASE WHEN prev_snapshot IS NULL THEN creation_date ELSE last_update_date END AS start_date
    FROM m_steps
    WHERE prev_snapshot IS NULL OR prev_category IS DISTINCT FROM category
       OR prev_terms IS DISTINCT FROM payment_terms
), m_numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vendor_id ORDER BY snapshot_no) AS version_number,
        lead(start_date) OVER (PARTITION BY vendor_id ORDER BY snapshot_no) AS next_start,
        row_number() OVER (PARTITION BY snapshot_no ORDER BY vendor_id) AS pos_in_snapshot
    FROM m_versions
), m_offsets AS (
    SELECT snapshot_no,
        coalesce(sum(n) OVER (ORDER BY snapshot_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM (SELECT snapshot_no, count(*) AS n FROM m_versions GROUP BY snapshot_no)
)
SELECT CAST(o.before + v.pos_in_snapshot AS BIGINT) AS vendor_key, v.vendor_id, v.vendor_name,
    v.category, v.region, v.payment_terms, v.payment_terms_days, v.currency,
    v.start_date AS effective_start_date,
    coalesce(CAST(v.next_start - INTERVAL 1 DAY AS DATE), DATE '9999-12-31') AS effective_end_date,
    v.next_start IS NULL AS is_current, CAST(v.version_number AS INTEGER) AS version_number,
    v.creation_date AS source_creation_date, v.last_update_date AS source_last_update,
    v.data_quality_flags
FROM m_numbered v JOIN m_offsets o USING (snapshot_no)
