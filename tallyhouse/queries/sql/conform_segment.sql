WITH spellings AS (
    SELECT 'core_customers.segmento' AS field, coalesce(segmento, '') AS raw_value FROM core_customers
    UNION ALL SELECT 'crm_records.segment', coalesce(segment, '') FROM crm_records
)
SELECT field, raw_value,
       CASE lower(trim(raw_value, WHITE_SPACE))
            WHEN 'personal' THEN 'retail' WHEN 'high value' THEN 'premium'
            WHEN 'corp' THEN 'corporate' WHEN 'business' THEN 'sme'
            ELSE if(raw_value = '', 'unknown', lower(trim(raw_value, WHITE_SPACE))) END AS code,
       count(*) AS row_count
FROM spellings
GROUP BY field, raw_value
