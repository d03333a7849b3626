SELECT time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(back) AS window_start, device, count(*) AS event_count,
       count(*) FILTER (success = 0) AS failure_count, failure_count >= 3 AND 2 * failure_count >= event_count AS is_alert
FROM (SELECT DISTINCT event_id, ts, device, success FROM event_rows WHERE ts IS NOT NULL), unnest([0, 15, 30, 45]) b (back)
GROUP BY window_start, device
