-- The parseable ledger rows with their account's owner and currency.
SELECT t.row_no, txn_id, acc_num AS account_id, owner.customer_id, parsed_ts AS ts, lower(txn_type) AS txn_type,
       abs(parsed_amount) AS amount, coalesce(owner.currency, t.currency) AS currency, lower(channel) AS channel,
       lower(t.status) AS status, description
FROM trimmed_ledger t
JOIN standardize_amounts a ON a.row_no = t.row_no AND a.field = 'ledger_entries.amount'
JOIN standardize_timestamps s ON s.row_no = t.row_no AND s.field = 'ledger_entries.txn_time'
LEFT JOIN latest_accounts owner ON owner.account_id = acc_num
WHERE parsed_amount IS NOT NULL AND parsed_ts IS NOT NULL
