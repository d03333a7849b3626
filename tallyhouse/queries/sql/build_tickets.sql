SELECT * EXCLUDE (row_no) FROM latest_tickets WHERE customer_id IN (SELECT customer_id FROM build_customers)
