-- The foreign key of each id's winning row, before orphans are left out.
WITH children (source, child_table, fk_column, row_no, record_key, parent_key) AS (
    SELECT 'core_accounts', 'dim_account', 'customer_id', row_no, account_id, customer_id FROM latest_accounts
    UNION ALL SELECT 'ledger_entries', 'fact_transactions', 'customer_id', row_no, txn_id, customer_id FROM latest_postings
    UNION ALL SELECT 'ledger_entries', 'fact_transactions', 'account_id', row_no, txn_id, account_id FROM latest_postings
    UNION ALL SELECT 'loan_records', 'fact_loans', 'customer_id', row_no, loan_id, customer_id FROM latest_loans
    UNION ALL SELECT 'call_tickets', 'fact_support_tickets', 'customer_id', row_no, ticket_id, customer_id FROM latest_tickets
    UNION ALL SELECT 'app_events', 'fact_app_events', 'customer_id', row_no, event_id, customer_id FROM latest_events
), parents (fk_column, parent_key, present) AS (
    SELECT 'customer_id', customer_id, true FROM build_customers
    UNION ALL SELECT 'account_id', account_id, true FROM build_accounts
)
SELECT children.*, parent_key IS NOT NULL AND present IS NULL AS dangles
FROM children LEFT JOIN parents USING (fk_column, parent_key)
