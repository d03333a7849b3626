SELECT row_no, txn_id, account_id, customer_id, ts, txn_type, amount, nullif(amount_usd, 0) AS amount_usd, currency,
       channel, status, description
FROM ledger_rows JOIN conversions USING (row_no)
WHERE source = 'ledger_entries'
