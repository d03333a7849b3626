WITH cents AS (
    SELECT country, CAST(100 * sum(principal_usd) AS HUGEINT) AS lent,
           CAST(100 * sum(if(status IN ('defaulted', 'written_off', 'restructured'), principal_usd, NULL)) AS HUGEINT) AS soured
    FROM build_loans
    GROUP BY ALL
)
SELECT country, CAST(lent * 0.01 AS BIGINT) AS total_portfolio_usd, CAST(soured * 0.01 AS BIGINT) AS npl_usd,
       round(10000 * soured / nullif(lent, 0)) / 100 AS npl_rate_pct
FROM cents
