SELECT DISTINCT ON (txn_id) * FROM clean_ledger ORDER BY txn_id, row_no DESC
