SELECT account_id AS payer, regexp_extract(description, 'TO (ACC[0-9]+)', 1) AS payee, ts, amount_usd, fraud_flag
FROM transaction_details
WHERE txn_type = 'transfer' AND payee NOT IN ('', payer) AND payee IN (SELECT account_id FROM build_accounts)
