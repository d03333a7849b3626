SELECT row_no, txn_id, account_id, ts, amount_usd FROM clean_ledger WHERE hour(ts) BETWEEN 2 AND 4 AND amount_usd > 5000
