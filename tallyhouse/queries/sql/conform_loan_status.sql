SELECT 'loan_records.status' AS field, coalesce(status, '') AS raw_value,
       CASE lower(trim(raw_value, WHITE_SPACE))
            WHEN 'activo' THEN 'active' WHEN 'paidoff' THEN 'paid_off' WHEN 'defualted' THEN 'defaulted'
            ELSE lower(trim(raw_value, WHITE_SPACE)) END AS code,
       count(*) AS row_count
FROM loan_records
GROUP BY raw_value
