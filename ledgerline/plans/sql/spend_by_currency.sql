SELECT currency, count(*) AS invoice_count, CAST(sum(amount) AS DECIMAL(25,2)) AS total_entered,
       CAST(sum(amount_usd) AS DECIMAL(25,2)) AS total_usd
FROM s_invoices GROUP BY currency
