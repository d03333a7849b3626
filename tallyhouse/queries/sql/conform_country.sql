SELECT 'core_customers.pais' AS field, coalesce(pais, '') AS raw_value,
       CASE WHEN upper(trim(raw_value, WHITE_SPACE)) IN ('AR', 'ARG', 'ARGENTINA') THEN 'AR'
            WHEN upper(trim(raw_value, WHITE_SPACE)) IN ('UY', 'URY', 'URUGUAY') THEN 'UY'
            WHEN upper(trim(raw_value, WHITE_SPACE)) IN ('US', 'USA', 'UNITED STATES', 'ESTADOS UNIDOS') THEN 'US'
       END AS code,
       count(*) AS row_count
FROM core_customers
GROUP BY raw_value
