WITH histories AS (
    SELECT txn_id, account_id, amount_usd, count(*) OVER past AS history_count, avg(amount_usd) OVER past AS mean_usd,
           stddev_samp(amount_usd) OVER past AS stddev_usd
    FROM build_transactions
    WHERE amount_usd IS NOT NULL
    WINDOW past AS (PARTITION BY account_id ORDER BY date RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY history_count >= 10 AND min(amount_usd) OVER past < max(amount_usd) OVER past
)
SELECT *, (amount_usd - mean_usd) / stddev_usd AS z_score FROM histories WHERE z_score > 4
