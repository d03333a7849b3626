WITH RECURSIVE receipts AS (
    SELECT payee, ts FROM transfer_moves WHERE fraud_flag = 1
    UNION
    SELECT m.payee, m.ts FROM receipts r JOIN transfer_moves m ON m.payer = r.payee AND m.ts >= r.ts
)
SELECT payee AS account_id, min(ts) AS reached_at, count(*) AS tainted_moves, count(*) FILTER (fraud_flag = 1) AS direct_moves
FROM transfer_moves m
WHERE fraud_flag = 1 OR EXISTS (SELECT 1 FROM receipts r WHERE r.payee = m.payer AND r.ts <= m.ts)
GROUP BY ALL
