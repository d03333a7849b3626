SELECT row_no, txn_id, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INT) AS hour, amount FROM ledger_rows
