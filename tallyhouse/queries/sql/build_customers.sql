SELECT customer_id, first_name, last_name, born.parsed_date AS dob, countries.code AS country, city,
       segments.code AS segment, registered.parsed_date AS registered_at, status
FROM dedup_keep_first c
JOIN normalize_text n ON n.row_no = c.row_no
JOIN conform_country countries ON countries.raw_value = coalesce(pais, '')
JOIN conform_segment segments ON segments.raw_value = coalesce(segmento, '') AND segments.field = 'core_customers.segmento'
JOIN parsed_dates born ON born.row_no = c.row_no AND born.field = 'core_customers.fecha_nac'
JOIN parsed_dates registered ON registered.row_no = c.row_no AND registered.field = 'core_customers.fecha_alta'
WHERE countries.code IS NOT NULL
