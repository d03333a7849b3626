SELECT account_id, customer_id, balance_usd, last_txn_date,
       CAST((SELECT max(date) FROM build_transactions) - coalesce(last_txn_date, opened_at) AS INT) AS idle_days
FROM build_accounts
LEFT JOIN (SELECT account_id, max(date) AS last_txn_date FROM build_transactions GROUP BY ALL) USING (account_id)
WHERE status = 'ACTIVA' AND EXISTS (SELECT 1 FROM build_transactions)
  AND coalesce(coalesce(last_txn_date, opened_at) <= (SELECT max(date) - 365 FROM build_transactions), true)
