WITH ents AS (
    SELECT 'purchase_orders' AS entity,
        (SELECT count(*) FROM purchase_orders) AS bronze_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS distinct_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_orders) p
          WHERE upper(trim(p.currency)) NOT IN (SELECT currency_code FROM fx_rates)) AS no_rate_rows,
        (SELECT count(*) FROM s_purchase_orders) AS silver_rows,
        (SELECT count(*) FROM fact_purchase_order) AS gold_rows,
        (SELECT CAST(sum(po_amount_usd) AS DECIMAL(25,2)) FROM s_purchase_orders) AS silver_usd,
        (SELECT CAST(sum(po_amount_usd) AS DECIMAL(25,2)) FROM fact_purchase_order) AS gold_usd
    UNION ALL
    SELECT 'invoices', (SELECT count(*) FROM invoices), (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices)),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM invoices) p
          WHERE upper(trim(p.currency)) NOT IN (SELECT currency_code FROM fx_rates)),
        (SELECT count(*) FROM s_invoices), (SELECT count(*) FROM fact_invoice),
        (SELECT CAST(sum(amount_usd) AS DECIMAL(25,2)) FROM s_invoices),
        (SELECT CAST(sum(amount_usd) AS DECIMAL(25,2)) FROM fact_invoice)
    UNION ALL
    SELECT 'payments', (SELECT count(*) FROM payments), (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)),
        (SELECT count(*) FROM (SELECT DISTINCT * FROM payments) p
          WHERE upper(trim(p.currency)) NOT IN (SELECT currency_code FROM fx_rates)),
        (SELECT count(*) FROM s_payments), (SELECT count(*) FROM fact_payment),
        (SELECT CAST(sum(amount_paid_usd) AS DECIMAL(25,2)) FROM s_payments),
        (SELECT CAST(sum(amount_paid_usd) AS DECIMAL(25,2)) FROM fact_payment)
)
SELECT entity, bronze_rows, bronze_rows - distinct_rows AS exact_repeats, no_rate_rows, silver_rows,
       gold_rows, silver_usd, gold_usd,
       silver_rows = bronze_rows - (bronze_rows - distinct_rows) - no_rate_rows
         AND gold_rows = silver_rows AND gold_usd IS NOT DISTINCT FROM silver_usd AS balanced
FROM ents
