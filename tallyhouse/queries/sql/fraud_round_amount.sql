SELECT row_no, txn_id, account_id, ts, amount_usd FROM clean_ledger WHERE amount_usd % 5000 = 0
