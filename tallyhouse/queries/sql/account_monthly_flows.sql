WITH months AS (
    SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS txn_count,
           count(*) - count(amount_usd) AS unpriced_count,
           CAST(coalesce(sum(amount_usd) FILTER (txn_type = 'deposit'), 0) AS DECIMAL(28, 2)) AS inflow_usd,
           CAST(coalesce(sum(amount_usd) FILTER (txn_type <> 'deposit'), 0) AS DECIMAL(28, 2)) AS outflow_usd
    FROM build_transactions
    GROUP BY ALL
)
SELECT *, CAST(sum(inflow_usd - outflow_usd) OVER (PARTITION BY account_id ORDER BY month_start) AS DECIMAL(28, 2)) AS cumulative_net_usd
FROM months
