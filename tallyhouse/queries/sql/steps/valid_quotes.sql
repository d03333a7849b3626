WITH typed AS (
    SELECT row_no, provider, if(quote_date SIMILAR TO '\d{4}-\d\d-\d\d', TRY_CAST(quote_date AS DATE), NULL) AS date,
           trim(ars_usd, WHITE_SPACE) AS ars_text, TRY_CAST(ars_text AS DOUBLE) AS ars,
           trim(uyu_usd, WHITE_SPACE) AS uyu_text, TRY_CAST(uyu_text AS DOUBLE) AS uyu
    FROM fx_quotes
)
SELECT row_no, date, provider, ars, uyu
FROM typed
WHERE year(date) >= 1 AND provider IN ('Provider_A', 'Provider_B')
  AND (ars_text || uyu_text) SIMILAR TO '[0-9.eE+-]+' AND ars > 0 AND uyu > 0 AND isfinite(ars) AND isfinite(uyu)
