WITH items (customer_id, kind, marked, usd, day) AS (
    SELECT customer_id, kind, is_active, usd, NULL FROM positions
    UNION ALL SELECT customer_id, 'transaction', fraud_flag = 1, amount_usd, date FROM build_transactions
    UNION ALL SELECT customer_id, 'ticket', NULL, NULL, CAST(created_at AS DATE) FROM build_tickets
    UNION ALL SELECT customer_id, 'event', NULL, NULL, date FROM build_app_events
)
SELECT customer_id, country, segment, churn_risk,
       count(*) FILTER (kind = 'account') AS accounts,
       CAST(coalesce(sum(usd) FILTER (kind = 'account' AND marked), 0) AS DECIMAL(28, 2)) AS deposits_usd,
       count(*) FILTER (kind = 'loan') AS active_loans,
       CAST(coalesce(sum(usd) FILTER (kind = 'loan'), 0) AS DECIMAL(28, 2)) AS loans_usd,
       count(*) FILTER (kind = 'transaction') AS txn_count,
       CAST(coalesce(sum(usd) FILTER (kind = 'transaction'), 0) AS DECIMAL(28, 2)) AS volume_usd,
       count(*) FILTER (kind = 'transaction' AND marked) AS flagged_count,
       count(*) FILTER (kind = 'ticket') AS tickets,
       count(*) FILTER (kind = 'event') AS app_event_count,
       max(day) AS last_activity
FROM enrich_customers JOIN items USING (customer_id)
GROUP BY ALL
