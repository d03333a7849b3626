SELECT 'core_customers' AS source, row_no, customer_id AS record_key, 'unknown_country' AS reason, pais
FROM dedup_keep_first JOIN conform_country ON raw_value = coalesce(pais, '')
WHERE code IS NULL
