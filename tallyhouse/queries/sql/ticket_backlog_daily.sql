WITH spans AS (
    SELECT country, CAST(created_at AS DATE) AS opens, if(resolved_at IS NULL, NULL, CAST(greatest(resolved_at, created_at) AS DATE)) AS closes
    FROM build_tickets
    WHERE created_at IS NOT NULL
), calendar AS (
    SELECT country, CAST(unnest(generate_series(min(opens), max(coalesce(closes, opens)), INTERVAL 1 DAY)) AS DATE) AS date
    FROM spans
    GROUP BY country
)
SELECT country, date, count(*) FILTER (opens = date) AS opened, count(*) FILTER (closes = date) AS closed,
       count(*) FILTER (opens <= date AND (closes IS NULL OR closes > date)) AS backlog
FROM calendar JOIN spans USING (country)
GROUP BY ALL
