WITH measured (table_name, rows_read, rows_stored, customers, total_usd) AS (
    SELECT 'dim_account', (SELECT count(*) FROM core_accounts), count(*), count(DISTINCT customer_id), sum(balance_usd)
    FROM build_accounts
    UNION ALL SELECT 'dim_customer', (SELECT count(*) FROM core_customers), count(*), count(DISTINCT customer_id), NULL
    FROM enrich_customers
    UNION ALL SELECT 'fact_transactions', (SELECT count(*) FROM ledger_entries), count(*), count(DISTINCT customer_id), sum(amount_usd)
    FROM build_transactions
    UNION ALL SELECT 'fact_loans', (SELECT count(*) FROM loan_records), count(*), count(DISTINCT customer_id), sum(principal_usd)
    FROM build_loans
    UNION ALL SELECT 'fact_support_tickets', (SELECT count(*) FROM call_tickets), count(*), count(DISTINCT customer_id), NULL
    FROM build_tickets
    UNION ALL SELECT 'fact_app_events', (SELECT count(*) FROM app_events), count(*), count(DISTINCT customer_id), NULL
    FROM build_app_events
    UNION ALL SELECT 'dim_fx_rates', (SELECT count(*) FROM fx_quotes), count(*), NULL, NULL
    FROM build_fx_rates
)
SELECT * REPLACE (CAST(total_usd AS DECIMAL(28, 2)) AS total_usd) FROM measured
