-- printf rounds the exact binary value of a double.
WITH amounts (source, row_no, amount, currency, day) AS (
    SELECT 'core_accounts', row_no, balance, currency, opened_at FROM account_rows
    UNION ALL SELECT 'loan_records', row_no, principal, currency, start_date FROM loan_rows
    UNION ALL SELECT 'ledger_entries', row_no, amount, currency, CAST(ts AS DATE) FROM ledger_rows
), clamped AS (
    SELECT *, greatest((SELECT min(date) FROM build_fx_rates), least(day, (SELECT max(date) FROM build_fx_rates))) AS date
    FROM amounts
), priced AS (
    SELECT source, row_no, if(currency = 'USD', 1, rate_to_usd) AS rate,
           if(amount <> 0 AND day IS NOT NULL, TRY_CAST(printf('%.2f', amount / rate) AS DECIMAL(18, 2)), NULL) AS amount_usd
    FROM clamped LEFT JOIN build_fx_rates USING (currency, date)
)
SELECT source, row_no, if(amount_usd IS NULL, NULL, rate) AS rate_used, amount_usd FROM priced
