-- Quotients are scaled to whole units before rounding, where a true half is exact as a double.
SELECT country, channel, count(*) AS total_transactions, CAST(sum(amount_usd) AS BIGINT) AS volume_usd,
       round(CAST(100 * sum(amount_usd) AS HUGEINT) / total_transactions) / 100 AS avg_amount_usd,
       count(*) FILTER (fraud_flag = 1) AS fraud_count,
       round(10000 * fraud_count / total_transactions) / 100 AS fraud_rate_pct
FROM transaction_details
WHERE amount_usd IS NOT NULL
GROUP BY country, channel
