SELECT DISTINCT ON (loan_id) * FROM loan_rows ORDER BY loan_id, row_no DESC
