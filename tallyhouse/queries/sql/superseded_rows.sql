WITH contenders (source, row_no, record_key, content) AS (
    SELECT 'core_customers', row_no, trim(cust_id, WHITE_SPACE), [*COLUMNS(* EXCLUDE (row_no))] FROM core_customers
    UNION ALL SELECT 'core_accounts', row_no, trim(acc_num, WHITE_SPACE), [*COLUMNS(* EXCLUDE (row_no))] FROM core_accounts
    UNION ALL SELECT 'loan_records', row_no, trim(loan_id, WHITE_SPACE), [*COLUMNS(* EXCLUDE (row_no))] FROM loan_records
    UNION ALL SELECT 'call_tickets', row_no, trim(ticket_id, WHITE_SPACE), [*COLUMNS(* EXCLUDE (row_no))] FROM call_tickets
    UNION ALL SELECT 'ledger_entries', row_no, trim(txn_id, WHITE_SPACE), [*COLUMNS(* EXCLUDE (row_no))]
              FROM ledger_entries WHERE row_no IN (SELECT row_no FROM ledger_rows)
    UNION ALL SELECT 'app_events', row_no, event_id,
                     [*COLUMNS(* EXCLUDE (row_no, metadata)), metadata.amount::TEXT, metadata.duration_sec::TEXT, metadata.success::TEXT]
              FROM app_events WHERE row_no NOT IN (SELECT row_no FROM reject_malformed_events)
), contests AS (
    SELECT source, row_no, coalesce(record_key, '') AS record_key, first(row_no) OVER contest AS kept_row_no,
           [coalesce(v, '') FOR v IN content] = first([coalesce(v, '') FOR v IN content]) OVER contest AS identical
    FROM contenders
    WINDOW contest AS (PARTITION BY source, coalesce(record_key, '') ORDER BY if(source = 'core_customers', row_no, -row_no))
)
SELECT * FROM contests WHERE row_no <> kept_row_no
