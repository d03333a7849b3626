WITH pairs AS (
    SELECT c.customer_id, row_no, c.segment, segment_crm, lower(trim(first_name || ' ' || last_name, WHITE_SPACE)) AS core_name,
           lower(full_name) AS crm_name
    FROM build_customers c LEFT JOIN latest_crm USING (customer_id) LEFT JOIN trimmed_crm USING (row_no)
)
SELECT customer_id, 'segment' AS issue, segment AS core_value, segment_crm AS crm_value FROM pairs WHERE segment <> segment_crm
UNION ALL SELECT customer_id, 'name', core_name, crm_name FROM pairs WHERE core_name <> crm_name
UNION ALL SELECT customer_id, 'no_crm', NULL, NULL FROM pairs WHERE row_no IS NULL
