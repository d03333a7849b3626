SELECT f.row_no, f.event_id, t.customer_id, parsed_date AS date, lower(coalesce(r.event_type, '')) AS event_type,
       lower(coalesce(r.device, '')) AS device, coalesce(r.app_version, '') AS app_version,
       coalesce(r.session_id, '') AS session_id, f.amount, f.duration_sec, f.success, parsed_ts AS ts
FROM flatten_event_metadata f
JOIN app_events r ON r.row_no = f.row_no
JOIN trimmed_events t ON t.row_no = f.row_no
JOIN parsed_dates d ON d.row_no = f.row_no AND d.field = 'app_events.event_time'
JOIN standardize_timestamps s ON s.row_no = f.row_no AND s.field = 'app_events.event_time'
