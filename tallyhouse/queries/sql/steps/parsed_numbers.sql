WITH texts (field, row_no, raw_text, pattern) AS (
    SELECT 'crm_records.nps_score', row_no, nps_score, '\d+' FROM crm_records
    UNION ALL SELECT 'call_tickets.satisfaction', row_no, satisfaction, '\d+' FROM call_tickets
    UNION ALL SELECT 'crm_records.products_count', row_no, products_count, '[+-]?\d+' FROM crm_records
    UNION ALL SELECT 'loan_records.term_months', row_no, term_months, '[+-]?\d+' FROM loan_records
    UNION ALL SELECT 'loan_records.days_overdue', row_no, days_overdue, '[+-]?\d+' FROM loan_records
    UNION ALL SELECT 'loan_records.interest_rate', row_no, interest_rate, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'
    FROM loan_records
), numbers AS (
    SELECT field, row_no, coalesce(raw_text, '') AS raw_value, trim(raw_value, WHITE_SPACE) AS text,
           if(regexp_full_match(text, pattern), TRY_CAST(text AS DOUBLE), NULL) AS number,
           if(field LIKE '%interest_rate', isfinite(number), number BETWEEN -2147483648 AND 2147483647) AS fits
    FROM texts
)
SELECT field, row_no, raw_value,
       CASE WHEN fits THEN number WHEN text = '' AND field LIKE '%days_overdue' THEN 0 END AS parsed_number,
       CASE WHEN fits THEN 'ok' WHEN text = '' THEN 'blank' ELSE 'malformed' END AS outcome
FROM numbers
