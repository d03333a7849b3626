SELECT row_no, txn_id, account_id, ts, status, description
FROM ledger_rows
WHERE status = 'flagged' OR contains(description, '[SUSPICIOUS]')
