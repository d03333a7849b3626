WITH candidates AS (
    SELECT event_id, e.customer_id, txn_id, date_diff('second', e.ts, t.ts) AS lag
    FROM event_details e
    LEFT JOIN transaction_details t
      ON t.customer_id = e.customer_id AND t.amount = e.amount AND channel = 'mobile' AND abs(date_diff('second', e.ts, t.ts)) <= 300
    WHERE event_type IN ('transfer', 'pay_bill') AND success = 1 AND e.amount IS NOT NULL AND e.ts IS NOT NULL
)
SELECT event_id, customer_id, count(txn_id) AS candidate_count, first(txn_id ORDER BY abs(lag), txn_id) AS txn_id,
       first(lag ORDER BY abs(lag), txn_id) AS lag_sec
FROM candidates
GROUP BY ALL
