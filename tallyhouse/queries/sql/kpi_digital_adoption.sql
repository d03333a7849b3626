SELECT country, count(DISTINCT customer_id) AS digital_customers, count(*) AS total_events,
       round(10 * sum(duration_sec) / nullif(count(duration_sec), 0)) / 10 AS avg_session_sec,
       count(*) FILTER (device = 'ios') AS ios_events, count(*) FILTER (device = 'android') AS android_events,
       round(10000 * sum(1 - success) / count(*)) / 100 AS failure_rate_pct
FROM event_details
GROUP BY ALL
