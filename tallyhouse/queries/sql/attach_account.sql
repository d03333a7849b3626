SELECT row_no, account_id, customer_id, currency FROM ledger_rows
