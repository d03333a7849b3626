-- Every customer, account and active loan as one row of a single table, so that nothing counts twice.
WITH holdings AS (
    SELECT customer_id, 'customer' AS kind, status = 'A' AS is_active, NULL AS usd FROM build_customers
    UNION ALL SELECT customer_id, 'account', status = 'ACTIVA', if(balance_usd > 0, balance_usd, NULL) FROM build_accounts
    UNION ALL SELECT customer_id, 'loan', true, principal_usd FROM build_loans WHERE status = 'active'
)
SELECT * FROM holdings JOIN enrich_customers USING (customer_id)
