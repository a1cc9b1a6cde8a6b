SELECT vendor_id, vendor_name, category, region, invoice_count, total_spend_usd,
       CAST(spend_rank AS INTEGER) AS spend_rank,
       CAST(round(CAST(total_spend_usd AS DECIMAL(38,6)) * 100 / all_spend, 2) AS DECIMAL(5,2)) AS pct_of_total,
       CAST(round(CAST(cum_spend AS DECIMAL(38,6)) * 100 / all_spend, 2) AS DECIMAL(5,2)) AS cumulative_pct,
       CASE WHEN round(CAST(cum_spend AS DECIMAL(38,6)) * 100 / all_spend, 2) <= 80
            THEN 'Core 80% of spend' ELSE 'Long tail' END AS pareto_segment
FROM (
    SELECT s.*, c.vendor_name, c.category, c.region,
        row_number() OVER (ORDER BY total_spend_usd DESC, s.vendor_id) AS spend_rank,
        sum(total_spend_usd) OVER (ORDER BY total_spend_usd DESC, s.vendor_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_spend,
        sum(total_spend_usd) OVER () AS all_spend
    FROM (SELECT vendor_id, count(*) AS invoice_count,
                 CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_spend_usd
          FROM fact_invoice GROUP BY vendor_id) s
    LEFT JOIN current_vendor c ON s.vendor_id = c.vendor_id
)
ORDER BY spend_rank
