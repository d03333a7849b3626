SELECT e.*, country FROM latest_events e JOIN build_customers USING (customer_id)
