WITH held (book, customer_id, currency, amount, booked) AS (
    SELECT 'deposits', customer_id, currency, balance, balance_usd FROM build_accounts WHERE status = 'ACTIVA' AND balance_usd > 0
    UNION ALL
    SELECT 'loans', customer_id, currency, principal, principal_usd FROM build_loans WHERE status = 'active' AND principal_usd IS NOT NULL
), last_rates AS (
    SELECT currency, arg_max(rate_to_usd, date) AS rate FROM build_fx_rates GROUP BY ALL UNION ALL SELECT 'USD', 1
)
SELECT book, country, currency, count(*) AS positions, CAST(sum(booked) AS DECIMAL(28, 2)) AS booked_usd,
       CAST(sum(TRY_CAST(printf('%.2f', amount / rate) AS DECIMAL(18, 2))) AS DECIMAL(28, 2)) AS current_usd,
       CAST(current_usd - booked_usd AS DECIMAL(28, 2)) AS change_usd
FROM held JOIN last_rates USING (currency) JOIN build_customers USING (customer_id)
GROUP BY book, country, currency
