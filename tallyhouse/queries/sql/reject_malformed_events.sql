SELECT 'app_events' AS source, row_no, t.event_id AS record_key,
       if(coalesce(r.customer_id, '') = '', 'missing_customer', 'invalid_date') AS reason
FROM app_events r JOIN trimmed_events t USING (row_no)
WHERE coalesce(r.customer_id, '') = '' OR r.event_time = 'INVALID_DATE'
