SELECT p.*, CAST(ts AS DATE) AS date, CAST(hour(ts) AS INT) AS hour, fraud_flag, fraud_reason, country
FROM latest_postings p JOIN fraud_labels USING (row_no) JOIN build_customers USING (customer_id)
