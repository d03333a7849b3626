SELECT fraud_reason, count(*) AS flagged_txns, CAST(sum(amount_usd) AS BIGINT) AS total_exposure_usd,
       round(CAST(100 * sum(amount_usd) AS HUGEINT) / flagged_txns) / 100 AS avg_amount_usd,
       CAST(min(ts) AS DATE) AS first_seen, CAST(max(ts) AS DATE) AS last_seen
FROM transaction_details
WHERE fraud_reason <> '' AND amount_usd > 0
GROUP BY fraud_reason
