SELECT customer_id, event_id, txn_id, min(date_diff('second', e.ts, t.ts)) AS lag_sec, max(amount_usd) AS amount_usd
FROM event_rows e JOIN clean_ledger t USING (customer_id)
WHERE event_type = 'update_profile' AND success = 1 AND customer_id <> ''
  AND txn_type = 'transfer' AND amount_usd > 5000 AND t.ts BETWEEN e.ts AND e.ts + INTERVAL 1 HOUR
GROUP BY ALL
