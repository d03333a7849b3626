WITH trials AS (
    SELECT rule, confirmed, if(rule = 'any', fraud_flag = 1, contains(fraud_reason, rule)) AS fired
    FROM (SELECT rule FROM rule_names UNION ALL SELECT 'any')
    LEFT JOIN (SELECT * FROM build_transactions JOIN verdicts ON id = txn_id) ON true
)
SELECT rule, count(*) FILTER (fired AND confirmed) AS true_pos, count(*) FILTER (fired AND NOT confirmed) AS false_pos,
       count(*) FILTER (NOT fired AND confirmed) AS false_neg, count(*) FILTER (NOT fired AND NOT confirmed) AS true_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate, true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM trials
GROUP BY rule
