WITH steps AS (
    SELECT customer_id, event_type, ts FROM event_details WHERE success = 1 AND ts IS NOT NULL
), logins AS (
    SELECT customer_id, min(ts) AS first_login FROM steps WHERE event_type = 'login' GROUP BY ALL
), applications AS (
    SELECT customer_id, ts FROM steps JOIN logins USING (customer_id) WHERE event_type = 'apply_loan' AND ts >= first_login
), grants AS (
    SELECT customer_id FROM applications JOIN build_loans USING (customer_id) WHERE start_date - CAST(ts AS DATE) BETWEEN 0 AND 30
)
SELECT country, count(*) AS customers,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM logins)) AS logged_in,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM applications)) AS applied,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM grants)) AS granted
FROM build_customers
GROUP BY country
