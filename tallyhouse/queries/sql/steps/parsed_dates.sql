-- Every raw date, and the ticket times read as dates.
WITH texts AS (
    SELECT 'core_customers.fecha_nac' AS field, row_no, fecha_nac AS text FROM trimmed_customers
    UNION ALL SELECT 'core_customers.fecha_alta', row_no, fecha_alta FROM trimmed_customers
    UNION ALL SELECT 'core_accounts.apertura', row_no, apertura FROM trimmed_accounts
    UNION ALL SELECT 'crm_records.last_contact', row_no, last_contact FROM trimmed_crm
    UNION ALL SELECT 'loan_records.start_date', row_no, start_date FROM trimmed_loans
    UNION ALL SELECT 'loan_records.end_date', row_no, end_date FROM trimmed_loans
    UNION ALL SELECT 'app_events.event_time', row_no, event_time FROM trimmed_events
    UNION ALL SELECT 'call_tickets.created_at', row_no, created_at FROM trimmed_tickets
    UNION ALL SELECT 'call_tickets.resolved_at', row_no, resolved_at FROM trimmed_tickets
), numbers AS (
    SELECT *, TRY_CAST(regexp_extract_all(text, '[0-9]+') AS INT[]) AS n,
           if(field = 'core_customers.fecha_nac', 30, 69) AS pivot_year
    FROM texts
), dated AS (
    SELECT field, row_no, text, coalesce(
        if(text SIMILAR TO '\d{4}-\d\d?-\d\d?', TRY(make_date(n[1], n[2], n[3])), NULL),
        if(text SIMILAR TO '\d\d?/\d\d?/\d{4}', coalesce(TRY(make_date(n[3], n[2], n[1])), TRY(make_date(n[3], n[1], n[2]))), NULL),
        if(text SIMILAR TO '\d\d?-\d\d?-\d\d', TRY(make_date(n[3] + if(n[3] < pivot_year, 2000, 1900), n[1], n[2])), NULL),
        if(text SIMILAR TO '\d{8}', TRY(make_date(n[1] // 10000, n[1] // 100 % 100, n[1] % 100)), NULL),
        if(text SIMILAR TO '\d\d?-\d\d?-\d{4}', TRY(make_date(n[3], n[2], n[1])), NULL),
        if(text SIMILAR TO '\d{4}-\d\d?-\d\d?T\d\d?:\d\d?:\d\d?' AND n[4] < 24 AND n[5] < 60 AND n[6] < 60,
           TRY(make_date(n[1], n[2], n[3])), NULL)
    ) AS found
    FROM numbers
)
SELECT field, row_no, if(year(found) >= 1, found, NULL) AS parsed_date,
       CASE WHEN year(found) >= 1 THEN 'ok'
            WHEN text IN ('', 'INVALID_DATE', 'None') THEN 'missing'
            ELSE 'unparseable' END AS outcome
FROM dated
