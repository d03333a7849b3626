WITH items AS (
    SELECT kind, usd FROM positions WHERE is_active
    UNION ALL SELECT 'alert', amount_usd FROM build_transactions WHERE fraud_flag = 1
)
SELECT count(*) FILTER (kind = 'customer') AS active_customers,
       count(*) FILTER (kind = 'account') AS active_accounts,
       CAST(sum(usd) FILTER (kind = 'account') AS BIGINT) AS total_deposits_usd,
       count(*) FILTER (kind = 'loan') AS active_loans,
       CAST(sum(usd) FILTER (kind = 'loan') AS BIGINT) AS loan_portfolio_usd,
       count(*) FILTER (kind = 'alert') AS flagged_transactions,
       CAST(sum(usd) FILTER (kind = 'alert') AS BIGINT) AS fraud_exposure_usd
FROM items
