SELECT DISTINCT ON (date) date, provider, row_no, ars AS ars_usd, uyu AS uyu_usd
FROM valid_quotes
ORDER BY date, provider, row_no DESC
