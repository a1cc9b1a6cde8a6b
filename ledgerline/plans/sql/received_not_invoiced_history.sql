WITH month_ends AS (
    SELECT last_day(CAST(m AS DATE)) AS month_end
    FROM (SELECT unnest(generate_series(date_trunc('month', min(goods_receipt_date)), TIMESTAMP '2026-03-01',
                                        INTERVAL 1 MONTH)) AS m
          FROM fact_purchase_order)
),
owed AS (
    SELECT e.month_end, p.vendor_key, p.currency, p.goods_receipt_date,
           p.po_amount - coalesce(sum(i.amount), 0) AS open_amount
    FROM month_ends e
    JOIN fact_purchase_order p ON p.goods_receipt_date <= e.month_end
    LEFT JOIN fact_invoice i ON i.po_id = p.po_id AND i.invoice_date <= e.month_end
    GROUP BY e.month_end, p.po_id, p.vendor_key, p.currency, p.goods_receipt_date, p.po_amount
),
in_usd AS (
    SELECT o.*, v.category, round(CAST(o.open_amount AS DECIMAL(18,2)) * CAST(r.rate_to_usd AS DECIMAL(12,6)), 2) AS usd
    FROM owed o JOIN dim_vendor v ON v.vendor_key = o.vendor_key JOIN fx_rates r ON r.currency_code = o.currency
    WHERE o.open_amount > 0
)
SELECT month_end, category, count(*) AS open_orders, CAST(sum(usd) AS DECIMAL(25,2)) AS accrued_usd,
       CAST(coalesce(sum(usd) FILTER (month_end - goods_receipt_date > 90), 0) AS DECIMAL(25,2)) AS over_90_days_usd
FROM in_usd GROUP BY month_end, category
