WITH flagged AS (SELECT txn_id, amount_usd, string_split(fraud_reason, '|') AS labels FROM build_transactions WHERE fraud_flag = 1)
SELECT a.rule AS rule_a, b.rule AS rule_b, count(txn_id) AS txn_count,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28, 2)) AS exposure_usd,
       count(*) FILTER (len(labels) = if(a.place = b.place, 1, 2)) AS exclusive_count
FROM rule_names a
JOIN rule_names b ON a.place <= b.place
LEFT JOIN flagged ON list_has_all(labels, [a.rule, b.rule])
GROUP BY ALL
