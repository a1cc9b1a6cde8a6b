SELECT n.snapshot_no, n.vendor_id,
       CASE WHEN o.vendor_id IS NULL THEN 'NEW'
            WHEN o.category IS DISTINCT FROM n.category OR o.payment_terms IS DISTINCT FROM n.payment_terms THEN 'CHANGED'
            ELSE 'RENAMED' END AS change_type,
       o.vendor_name AS old_name, n.vendor_name AS new_name, o.category AS old_category,
       n.category AS new_category, o.payment_terms AS old_terms, n.payment_terms AS new_terms,
       n.last_update_date AS change_date
FROM s_vendors n
LEFT JOIN s_vendors o ON o.vendor_id = n.vendor_id AND o.snapshot_no = n.snapshot_no - 1
WHERE n.snapshot_no > (SELECT min(snapshot_no) FROM s_vendors)
  AND (o.vendor_id IS NULL OR o.category IS DISTINCT FROM n.category
       OR o.payment_terms IS DISTINCT FROM n.payment_terms OR o.vendor_name IS DISTINCT FROM n.vendor_name)
