WITH rapid AS (
    SELECT *, coalesce(ts > lag(ts) OVER timeline + INTERVAL 600 SECOND, true) AS opens,
           count(*) OVER (timeline RANGE BETWEEN CURRENT ROW AND INTERVAL 600 SECOND FOLLOWING) AS ahead
    FROM clean_ledger
    WHERE row_no IN (SELECT row_no FROM fraud_velocity)
    WINDOW timeline AS (PARTITION BY account_id ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id ORDER BY ts) AS episode FROM rapid
)
SELECT account_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS row_count, count(DISTINCT txn_id) AS txn_count,
       CAST(sum(amount_usd) AS DECIMAL(28, 2)) AS total_usd, max(ahead) AS peak_rows
FROM numbered
GROUP BY account_id, episode
