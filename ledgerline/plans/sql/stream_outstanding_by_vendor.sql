SELECT vendor_id, count(*) AS invoice_count, CAST(sum(amount_usd) AS DECIMAL(25,2)) AS invoiced_usd,
       count(*) FILTER (WHERE status = 'Unpaid') AS unpaid_count,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE status = 'Unpaid'), 0) AS DECIMAL(25,2)) AS unpaid_usd
FROM s_invoices GROUP BY vendor_id
