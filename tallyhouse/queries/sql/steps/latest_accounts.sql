SELECT DISTINCT ON (account_id) * FROM account_rows ORDER BY account_id, row_no DESC
