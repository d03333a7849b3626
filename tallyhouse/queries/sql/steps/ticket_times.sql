SELECT field, row_no, coalesce(parsed_ts, CAST(parsed_date AS TIMESTAMP)) AS ts,
       if(parsed_ts IS NULL, outcome, 'ok') AS outcome
FROM standardize_timestamps JOIN parsed_dates USING (field, row_no)
WHERE field LIKE 'call_tickets.%'
