WITH depositors AS (
    SELECT country, customer_id, sum(usd) AS held FROM positions WHERE kind = 'account' AND is_active AND usd > 0 GROUP BY ALL
), placed AS (
    SELECT *, 10 * (row_number() OVER (PARTITION BY country ORDER BY held DESC, customer_id) - 1) // count(*) OVER (PARTITION BY country) AS tenth
    FROM depositors
), deciles AS (
    SELECT country, CAST(tenth + 1 AS INT) AS decile, count(*) AS customers,
           CAST(sum(held) AS DECIMAL(28, 2)) AS deposits_usd, CAST(min(held) AS DECIMAL(28, 2)) AS min_usd
    FROM placed
    GROUP BY ALL
)
SELECT *, 100 * deposits_usd / sum(deposits_usd) OVER (PARTITION BY country) AS share_pct,
       100 * sum(deposits_usd) OVER (PARTITION BY country ORDER BY decile) / sum(deposits_usd) OVER (PARTITION BY country)
           AS cumulative_share_pct
FROM deciles
