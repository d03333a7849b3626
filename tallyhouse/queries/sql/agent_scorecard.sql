WITH judged AS (
    SELECT *, date_diff('second', created_at, resolved_at) AS elapsed, EXISTS (
        SELECT 1 FROM build_tickets later
        WHERE later.customer_id = t.customer_id AND later.category = t.category
          AND later.created_at > t.created_at AND later.created_at <= t.created_at + INTERVAL 168 HOUR
    ) AS came_back
    FROM build_tickets t
)
SELECT agent_id, count(*) AS tickets, median(elapsed) FILTER (elapsed >= 0) / 60 AS median_resolution_min,
       sum(satisfaction) / nullif(count(satisfaction), 0) AS avg_satisfaction,
       count(*) FILTER (resolution = 'escalated') AS escalated_count, count(*) FILTER (came_back) AS repeat_count
FROM judged
GROUP BY ALL
