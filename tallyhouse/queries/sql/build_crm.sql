SELECT t.row_no, t.crm_id, customer_id, match_method, nullif(t.email, '') AS email, nullif(t.phone, '') AS phone,
       code AS segment_crm, nullif(t.assigned_exec, '') AS assigned_exec, parsed_date AS last_contact,
       CAST(nps.parsed_number AS INT) AS nps_score, lower(t.churn_risk) AS churn_risk,
       CAST(products.parsed_number AS INT) AS products_count
FROM trimmed_crm t
JOIN crm_records r ON r.row_no = t.row_no
JOIN resolve_identities i ON i.row_no = t.row_no
JOIN conform_segment s ON s.raw_value = coalesce(r.segment, '') AND s.field = 'crm_records.segment'
JOIN parsed_dates d ON d.row_no = t.row_no AND d.field = 'crm_records.last_contact'
JOIN parsed_numbers nps ON nps.row_no = t.row_no AND nps.field = 'crm_records.nps_score'
JOIN parsed_numbers products ON products.row_no = t.row_no AND products.field = 'crm_records.products_count'
