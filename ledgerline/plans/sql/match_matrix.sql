SELECT v.vendor_name, m.po_id,
       CASE WHEN m.po_amount <> 0 AND NOT m.over_exact AND NOT m.under_exact THEN m.pct_variance END AS within_tolerance,
       CASE WHEN m.po_amount <> 0 AND m.over_exact THEN m.pct_variance END AS over_billed,
       CASE WHEN m.po_amount <> 0 AND m.under_exact THEN m.pct_variance END AS under_billed,
       CASE WHEN m.po_amount = 0 THEN m.pct_variance END AS unassessable
FROM po_match m LEFT JOIN dim_vendor v ON m.vendor_key = v.vendor_key
