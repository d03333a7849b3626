SELECT CAST(ts AS DATE) AS date, coalesce(country, 'unknown') AS country, channel, count(*) AS row_count,
       count(*) - count(amount_usd) AS unpriced_count, CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28, 2)) AS volume_usd
FROM clean_ledger LEFT JOIN build_customers USING (customer_id)
GROUP BY ALL
