WITH timed AS (SELECT *, date_diff('second', created_at, resolved_at) AS elapsed FROM build_tickets)
SELECT country, category, count(*) AS tickets,
       round(sum(elapsed) / nullif(6 * count(elapsed), 0)) / 10 AS avg_resolution_min,
       round(100 * sum(satisfaction) / nullif(count(satisfaction), 0)) / 100 AS avg_satisfaction,
       count(*) FILTER (resolution = 'escalated') AS escalated_count
FROM timed
GROUP BY ALL
