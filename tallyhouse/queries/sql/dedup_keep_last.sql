SELECT DISTINCT ON (t.acc_num) t.acc_num AS account_id, r.*
FROM core_accounts r JOIN trimmed_accounts t USING (row_no)
ORDER BY t.acc_num, row_no DESC
