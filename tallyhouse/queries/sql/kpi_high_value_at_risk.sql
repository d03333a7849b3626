WITH depositors AS (
    SELECT customer_id, concat(first_name, ' ', last_name) AS customer_name, country, segment, churn_risk, nps_score,
           CAST(sum(usd) FILTER (kind = 'account') AS BIGINT) AS total_deposits_usd,
           count(*) FILTER (kind = 'loan') AS active_loans
    FROM positions
    WHERE is_active AND churn_risk = 'high'
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM build_tickets t WHERE t.customer_id = depositors.customer_id) AS support_tickets_ytd
FROM depositors
WHERE total_deposits_usd > 10000
QUALIFY row_number() OVER (ORDER BY total_deposits_usd DESC, customer_id) <= 20
