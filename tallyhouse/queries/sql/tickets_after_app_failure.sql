SELECT ticket_id, category, count(*) OVER (PARTITION BY ticket_id) AS failure_count, event_id, event_type, app_version,
       date_diff('second', ts, created_at) AS lag_sec
FROM build_tickets JOIN event_details USING (customer_id)
WHERE success = 0 AND ts BETWEEN created_at - INTERVAL 24 HOUR AND created_at
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY ts DESC, event_id) = 1
