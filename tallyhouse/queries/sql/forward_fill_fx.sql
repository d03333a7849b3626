WITH calendar AS (
    SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM reconcile_fx_providers
)
SELECT calendar.date, quote.date AS quoted_on, CAST(calendar.date - quote.date AS INT) AS age_days, ars_usd, uyu_usd
FROM calendar ASOF JOIN reconcile_fx_providers quote ON calendar.date >= quote.date
