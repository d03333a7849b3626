WITH visits AS (
    SELECT country, customer_id, date, CAST(date_trunc('month', min(date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM event_details
    WHERE date IS NOT NULL
), cohorts AS (
    SELECT country, cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY ALL
)
SELECT country, cohort_month, CAST(date_diff('month', cohort_month, date) AS INT) AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, 100 * active_customers / cohort_size AS retention_pct
FROM visits JOIN cohorts USING (country, cohort_month)
GROUP BY country, cohort_month, months_since, cohort_size
