SELECT ticket_id, r.customer_id, count(txn_id) AS txn_count, count(*) FILTER (fraud_flag = 1) AS flagged_count,
       CAST(coalesce(sum(amount_usd) FILTER (fraud_flag = 1), 0) AS DECIMAL(28, 2)) AS flagged_usd,
       first(txn_id ORDER BY ts DESC, txn_id) FILTER (fraud_flag = 1) AS last_flagged_txn_id
FROM build_tickets r
LEFT JOIN transaction_details t ON t.customer_id = r.customer_id AND ts BETWEEN created_at - INTERVAL 168 HOUR AND created_at
WHERE category = 'fraud_report' AND created_at IS NOT NULL
GROUP BY ALL
