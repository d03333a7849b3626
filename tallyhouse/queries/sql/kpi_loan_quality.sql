SELECT country, status, count(*) AS loans, CAST(sum(principal_usd) AS BIGINT) AS principal_usd,
       round(CAST(10000 * sum(CAST(interest_rate::TEXT AS DECIMAL(30, 12))) AS DOUBLE) / nullif(count(interest_rate), 0)) / 100
           AS avg_rate_pct,
       round(10 * sum(days_overdue) / nullif(count(days_overdue), 0)) / 10 + 0 AS avg_days_overdue
FROM build_loans
GROUP BY ALL
