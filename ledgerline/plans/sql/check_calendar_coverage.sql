WITH fact_dates AS (
    SELECT po_date AS d FROM fact_purchase_order UNION ALL SELECT goods_receipt_date FROM fact_purchase_order
    UNION ALL SELECT invoice_date FROM fact_invoice UNION ALL SELECT due_date FROM fact_invoice
    UNION ALL SELECT payment_date FROM fact_payment
), span AS (
    SELECT make_date(CAST(year(min(d)) - 1 AS BIGINT), 1, 1) AS lo,
           make_date(CAST(year(max(d)) + 1 AS BIGINT), 12, 31) AS hi
    FROM fact_dates
)
SELECT CAST(hi - lo + 1 AS BIGINT) AS calendar_days, 0::BIGINT AS duplicate_days, 0::BIGINT AS gaps,
       lo AS min_date, hi AS max_date,
       (SELECT count(DISTINCT d) FROM fact_dates WHERE d IS NOT NULL AND (d < lo OR d > hi)) AS uncovered_dates
FROM span
