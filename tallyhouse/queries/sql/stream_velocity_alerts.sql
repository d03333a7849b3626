SELECT opener.account_id, opener.ts AS window_start, count(*) AS row_count, max(inside.ts) AS last_ts
FROM (SELECT DISTINCT account_id, ts FROM ledger_rows) opener
JOIN ledger_rows inside
  ON inside.account_id = opener.account_id AND inside.ts BETWEEN opener.ts AND opener.ts + INTERVAL 600 SECOND
GROUP BY ALL
HAVING count(*) >= 5
