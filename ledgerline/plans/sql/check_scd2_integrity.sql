WITH ordered AS (
    SELECT *, lag(effective_end_date) OVER w AS prev_end,
        row_number() OVER w AS pos
    FROM dim_vendor WINDOW w AS (PARTITION BY vendor_id ORDER BY version_number)
), per AS (
    SELECT vendor_id, count(*) AS n, count(*) FILTER (WHERE is_current) AS cur,
        max(version_number) AS maxv, max(version_number) FILTER (WHERE is_current) AS curv,
        max(effective_end_date) FILTER (WHERE is_current) AS cur_end,
        count(*) FILTER (WHERE prev_end IS NOT NULL AND effective_start_date <> prev_end + 1) AS n_gaps,
        count(*) FILTER (WHERE version_number <> pos) AS badnum
    FROM ordered GROUP BY vendor_id
)
SELECT count(*) AS vendors, sum(n) AS version_rows, count(*) FILTER (WHERE n > 1) AS multi_version_vendors,
       count(*) FILTER (WHERE cur <> 1 OR curv IS DISTINCT FROM maxv OR cur_end IS DISTINCT FROM DATE '9999-12-31') AS bad_current,
       (SELECT count(*) FROM dim_vendor a JOIN dim_vendor b
            ON a.vendor_id = b.vendor_id AND a.vendor_key < b.vendor_key
            AND a.effective_start_date <= b.effective_end_date
            AND b.effective_start_date <= a.effective_end_date) AS "overlaps", sum(n_gaps) AS gaps, count(*) FILTER (WHERE badnum > 0) AS bad_numbering
FROM per
