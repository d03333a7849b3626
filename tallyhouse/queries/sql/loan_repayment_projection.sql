WITH schedule AS (
    SELECT country, start_date, CAST(principal_usd AS DOUBLE) AS p, interest_rate / 12 AS i, term_months AS n,
           unnest(generate_series(1, term_months)) AS k
    FROM build_loans
    WHERE status = 'active' AND principal_usd > 0 AND interest_rate BETWEEN 0 AND 1 AND term_months BETWEEN 1 AND 600
), shares AS (
    SELECT *, if(i = 0, p / n, p * i / (1 - pow(1 + i, -n))) AS payment, (payment - p * i) * pow(1 + i, k - 1) AS repaid
    FROM schedule
)
SELECT country, CAST(date_trunc('month', start_date) + to_months(CAST(k AS INT)) AS DATE) AS month_start,
       count(*) AS instalments, sum(payment - repaid) AS interest_usd, sum(repaid) AS repaid_usd
FROM shares
GROUP BY ALL
