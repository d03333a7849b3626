WITH gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY customer_id ORDER BY ts) + INTERVAL 1800 SECOND AS opens
    FROM (SELECT DISTINCT event_id, customer_id, ts FROM event_rows WHERE ts IS NOT NULL AND customer_id <> '')
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY ts) AS session_no FROM gaps
)
SELECT customer_id, min(ts) AS started_at, max(ts) AS ended_at, date_diff('second', min(ts), max(ts)) AS length_sec,
       count(*) AS event_count
FROM numbered
GROUP BY customer_id, session_no
