SELECT account_id, customer_id, product, currency, balance, amount_usd AS balance_usd, opened_at, status
FROM latest_accounts JOIN conversions USING (row_no)
WHERE source = 'core_accounts' AND customer_id IN (SELECT customer_id FROM build_customers)
