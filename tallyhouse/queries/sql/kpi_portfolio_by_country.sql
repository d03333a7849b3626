SELECT country,
       count(*) FILTER (kind = 'customer') AS customers,
       count(*) FILTER (kind = 'account') AS accounts,
       CAST(sum(usd) FILTER (kind = 'account') AS BIGINT) AS deposits_usd,
       count(*) FILTER (kind = 'loan') AS loans,
       CAST(sum(usd) FILTER (kind = 'loan') AS BIGINT) AS loan_portfolio_usd
FROM positions
GROUP BY ALL
