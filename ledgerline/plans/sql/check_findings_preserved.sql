WITH si AS (SELECT * FROM s_invoices),
billing AS (SELECT po_id, sum(amount) AS total FROM si WHERE po_id IS NOT NULL GROUP BY po_id)
SELECT 'duplicate_pairs' AS finding,
       (SELECT count(*) FROM si a JOIN si b ON a.vendor_id = b.vendor_id AND a.amount = b.amount
          AND a.invoice_id < b.invoice_id AND abs(b.invoice_date - a.invoice_date) <= 3) AS silver_count
UNION ALL SELECT 'non_po_invoices', (SELECT count(*) FROM si WHERE po_id IS NULL)
UNION ALL SELECT 'unpaid_invoices', (SELECT count(*) FROM si WHERE status = 'Unpaid')
UNION ALL SELECT 'match_exceptions',
       (SELECT count(*) FROM billing b JOIN s_purchase_orders p USING (po_id)
        WHERE p.po_amount > 0 AND abs(b.total - p.po_amount) * 20 > p.po_amount)
UNION ALL SELECT 'late_payments',
       (SELECT count(*) FROM s_payments p JOIN si i ON p.invoice_id = i.invoice_id WHERE p.payment_date > i.due_date)
