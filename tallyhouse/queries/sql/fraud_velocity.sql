WITH openers AS (
    SELECT account_id, ts FROM ledger_rows
    QUALIFY lead(ts, 4) OVER (PARTITION BY account_id ORDER BY ts) <= ts + INTERVAL 600 SECOND
)
SELECT row_no, txn_id, l.account_id, l.ts, count(*) AS bursts
FROM ledger_rows l JOIN openers o ON o.account_id = l.account_id AND l.ts BETWEEN o.ts AND o.ts + INTERVAL 600 SECOND
GROUP BY ALL
