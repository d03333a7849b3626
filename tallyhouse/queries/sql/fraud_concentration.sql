SELECT country, channel, hour, count(*) AS txn_count, count(*) FILTER (fraud_flag = 1) AS flagged_count,
       count(DISTINCT account_id) FILTER (fraud_flag = 1) AS flagged_accounts,
       CAST(coalesce(sum(amount_usd) FILTER (fraud_flag = 1), 0) AS DECIMAL(28, 2)) AS exposure_usd,
       100 * flagged_count / txn_count AS fraud_rate_pct
FROM transaction_details
GROUP BY CUBE (country, channel, hour)
HAVING count(*) > 0
