SELECT churn_risk, country,
       count(*) FILTER (kind = 'customer') AS customers,
       round(10 * sum(nps_score) FILTER (kind = 'customer') / nullif(count(nps_score) FILTER (kind = 'customer'), 0)) / 10 AS avg_nps,
       count(*) FILTER (kind = 'loan') AS active_loans,
       CAST(sum(usd) FILTER (kind = 'account' AND is_active) AS BIGINT) AS deposits_usd
FROM positions
WHERE churn_risk IS NOT NULL
GROUP BY ALL
