SELECT DISTINCT ON (id) trim(coalesce(txn_id, ''), WHITE_SPACE) AS id, confirmed
FROM fraud_reviews
WHERE confirmed IS NOT NULL
ORDER BY id, reviewed_at DESC NULLS LAST, row_no DESC
