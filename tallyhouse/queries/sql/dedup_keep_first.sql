SELECT DISTINCT ON (t.cust_id) t.cust_id AS customer_id, r.*
FROM core_customers r JOIN trimmed_customers t USING (row_no)
ORDER BY t.cust_id, row_no
