WITH raw AS (
    SELECT upper(trim(currency)) AS currency, count(*) AS raw_rows
    FROM (SELECT DISTINCT * FROM invoices) GROUP BY 1
), s AS (
    SELECT currency, count(*) AS silver_rows, CAST(sum(amount) AS DECIMAL(25,2)) AS total_entered,
        CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_usd,
        count(*) FILTER (WHERE currency <> 'USD' AND amount_usd = amount AND amount <> 0) AS unconverted_rows
    FROM s_invoices GROUP BY currency
)
SELECT coalesce(raw.currency, s.currency) AS currency, coalesce(raw.raw_rows, 0) AS raw_rows,
       coalesce(s.silver_rows, 0) AS silver_rows,
       coalesce(raw.currency, s.currency) IN (SELECT currency_code FROM fx_rates) AS has_rate,
       s.total_entered, s.total_usd, coalesce(s.unconverted_rows, 0) AS unconverted_rows
FROM raw FULL OUTER JOIN s ON raw.currency = s.currency
