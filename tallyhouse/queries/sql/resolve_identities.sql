WITH refs AS (
    SELECT row_no, nullif(core_ref, '') AS core_ref, ltrim(crm_id, '0') AS digits,
           if(crm_id SIMILAR TO '\d+', 'C' || repeat('0', greatest(5 - length(digits), 0)) || digits, NULL) AS number_ref
    FROM trimmed_crm
)
SELECT row_no, core_ref, number_ref, coalesce(linked.customer_id, numbered.customer_id) AS customer_id,
       CASE WHEN linked.customer_id IS NOT NULL THEN 'core_ref'
            WHEN numbered.customer_id IS NOT NULL THEN 'reconstructed'
            ELSE 'unresolved' END AS match_method
FROM refs
LEFT JOIN build_customers linked ON linked.customer_id = core_ref
LEFT JOIN build_customers numbered ON numbered.customer_id = number_ref
