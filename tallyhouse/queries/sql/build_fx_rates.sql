WITH chosen AS (
    SELECT DISTINCT ON (date) * FROM valid_quotes ORDER BY date, provider, row_no DESC
), calendar AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM chosen
)
SELECT calendar.date, unnest(['ARS', 'UYU']) AS currency, unnest([ars, uyu]) AS rate_to_usd,
       CASE WHEN chosen.date < calendar.date THEN 'carried' WHEN provider = 'Provider_A' THEN 'primary' ELSE 'fallback' END AS origin
FROM calendar ASOF JOIN chosen ON calendar.date >= chosen.date
