SELECT 'call_tickets.category' AS field, coalesce(category, '') AS raw_value,
       replace(lower(trim(raw_value, WHITE_SPACE)), ' ', '_') AS code, count(*) AS row_count
FROM call_tickets
GROUP BY raw_value
