WITH RECURSIVE edges AS (
    SELECT invoice_1 AS a, invoice_2 AS b FROM dup_pairs
    UNION ALL SELECT invoice_2, invoice_1 FROM dup_pairs
), reach(node, root) AS (
    SELECT a, a FROM edges
    UNION
    SELECT e.b, r.root FROM reach r JOIN edges e ON e.a = r.node
), comp AS (
    SELECT node AS invoice_id, min(root) AS cluster_id FROM reach GROUP BY node
)
SELECT c.invoice_id, c.cluster_id, count(*) OVER (PARTITION BY c.cluster_id) AS cluster_size,
       f.vendor_id, f.amount,
       min(f.invoice_date) OVER (PARTITION BY c.cluster_id) AS first_date,
       max(f.invoice_date) OVER (PARTITION BY c.cluster_id) AS last_date
FROM comp c JOIN fact_invoice f USING (invoice_id)
