SELECT 'ledger_entries' AS source, row_no, t.txn_id AS record_key,
       if(parsed_amount IS NULL, 'bad_amount', 'bad_timestamp') AS reason, r.amount, r.txn_time
FROM ledger_entries r JOIN trimmed_ledger t USING (row_no) JOIN standardize_amounts USING (row_no)
WHERE field = 'ledger_entries.amount' AND row_no NOT IN (SELECT row_no FROM ledger_rows)
