WITH texts AS (
    SELECT 'ledger_entries.txn_time' AS field, row_no, txn_time AS text FROM trimmed_ledger
    UNION ALL SELECT 'call_tickets.created_at', row_no, created_at FROM trimmed_tickets
    UNION ALL SELECT 'call_tickets.resolved_at', row_no, resolved_at FROM trimmed_tickets
    UNION ALL SELECT 'app_events.event_time', row_no, event_time FROM trimmed_events
), numbers AS (
    SELECT field, row_no, regexp_extract_all(text, '[0-9]+') || ['0'] AS d, CAST(CASE
        WHEN text SIMILAR TO '\d{4}-\d\d?-\d\d?[T ]\d\d?:\d\d?(:\d\d?)?' THEN d
        WHEN text SIMILAR TO '\d\d?/\d\d?/\d{4} \d\d?:\d\d?(:\d\d?)?' THEN [d[3], d[2], d[1], d[4], d[5], d[6]]
        WHEN text SIMILAR TO '\d{14}' THEN [text[1:4], text[5:6], text[7:8], text[9:10], text[11:12], text[13:14]]
    END AS INT[]) AS n
    FROM texts
)
SELECT field, row_no,
       if(n[1] >= 1 AND n[4] < 24 AND n[5] < 60 AND n[6] < 60,
          TRY(make_timestamp(n[1], n[2], n[3], n[4], n[5], n[6])), NULL) AS parsed_ts
FROM numbers
