SELECT txn_id, account_id, ts, count(*) OVER last_day AS pieces,
       CAST(sum(amount_usd) OVER last_day AS DECIMAL(28, 2)) AS total_usd, min(ts) OVER last_day AS first_ts
FROM transaction_details
WHERE amount_usd >= 4000 AND amount_usd < 5000
WINDOW last_day AS (PARTITION BY account_id ORDER BY ts RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW)
QUALIFY pieces >= 3
