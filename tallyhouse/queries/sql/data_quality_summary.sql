SELECT 'load' AS stage, table_name AS metric, rows_stored AS value FROM refresh_warehouse
UNION ALL SELECT 'fx', 'dates_loaded', count(DISTINCT date) FROM build_fx_rates WHERE origin <> 'carried'
UNION ALL SELECT 'fx', 'fallback_dates', count(DISTINCT date) FROM build_fx_rates WHERE origin = 'fallback'
UNION ALL SELECT 'fx', 'carried_dates', count(DISTINCT date) FROM build_fx_rates WHERE origin = 'carried'
UNION ALL SELECT 'customers', 'clean', count(*) FROM build_customers
UNION ALL SELECT 'customers', 'duplicates', count(*) FROM superseded_rows WHERE source = 'core_customers'
UNION ALL SELECT 'customers', 'unknown_country', count(*) FROM reject_unknown_country
UNION ALL SELECT 'crm', 'resolved', count(*) FROM build_crm WHERE match_method <> 'unresolved'
UNION ALL SELECT 'crm', 'reconstructed', count(*) FROM build_crm WHERE match_method = 'reconstructed'
UNION ALL SELECT 'crm', 'unresolved', count(*) FROM build_crm WHERE match_method = 'unresolved'
UNION ALL SELECT 'accounts', 'clean', count(*) FROM core_accounts
UNION ALL SELECT 'transactions', 'clean', count(*) FROM clean_ledger
UNION ALL SELECT 'transactions', 'parse_errors', count(*) FROM reject_unparseable_transactions
UNION ALL SELECT 'transactions', 'fraud_flags', count(*) FROM fraud_labels WHERE fraud_flag = 1
UNION ALL SELECT 'loans', 'clean', count(*) FROM loan_records
UNION ALL SELECT 'loans', 'status_corrections', count(*) FROM loan_rows WHERE status_corrected
UNION ALL SELECT 'tickets', 'clean', count(*) FROM call_tickets
UNION ALL SELECT 'app_events', 'rejected', count(*) FROM reject_malformed_events
UNION ALL SELECT 'app_events', 'clean', count(*) FROM app_events ANTI JOIN reject_malformed_events USING (row_no)
