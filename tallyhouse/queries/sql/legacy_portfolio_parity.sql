WITH siblings AS (
    SELECT *, count(*) FILTER (kind = 'loan') OVER (PARTITION BY customer_id) AS loans,
              count(*) FILTER (kind = 'account') OVER (PARTITION BY customer_id) AS accounts
    FROM positions
)
SELECT country,
       CAST(sum(usd) FILTER (kind = 'account') AS BIGINT) AS deposits_usd,
       CAST(sum(usd * greatest(loans, 1)) FILTER (kind = 'account') AS BIGINT) AS legacy_deposits_usd,
       CAST(sum(usd) FILTER (kind = 'loan') AS BIGINT) AS loan_portfolio_usd,
       CAST(sum(usd * greatest(accounts, 1)) FILTER (kind = 'loan') AS BIGINT) AS legacy_loan_portfolio_usd
FROM siblings
GROUP BY ALL
