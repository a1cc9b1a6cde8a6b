SELECT count(*) AS payments,
       count(*) FILTER (WHERE days_late > 0) AS late_payments,
       count(*) FILTER (WHERE days_late > 10) AS over_10_days_late,
       CAST(round(CAST(count(*) FILTER (WHERE days_late > 0) AS DECIMAL(38,6)) * 100 / count(*), 1) AS DECIMAL(5,1)) AS pct_late,
       CAST(round(CAST(sum(days_late) FILTER (WHERE days_late > 0) AS DECIMAL(38,6))
                  / nullif(count(*) FILTER (WHERE days_late > 0), 0), 1) AS DECIMAL(12,1)) AS avg_days_late,
       CAST(max(days_late) AS INTEGER) AS max_days_late
FROM fact_payment
