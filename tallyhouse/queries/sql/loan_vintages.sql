WITH quarters AS (
    SELECT country, CAST(date_trunc('quarter', start_date) AS DATE) AS vintage, count(*) AS loans,
           CAST(coalesce(sum(principal_usd), 0) AS DECIMAL(28, 2)) AS lent,
           count(*) FILTER (soured) AS npl_loans,
           CAST(coalesce(sum(principal_usd) FILTER (soured), 0) AS DECIMAL(28, 2)) AS npl_usd,
           count(*) FILTER (days_overdue BETWEEN 1 AND 30) AS overdue_1_30,
           count(*) FILTER (days_overdue BETWEEN 31 AND 90) AS overdue_31_90,
           count(*) FILTER (days_overdue > 90) AS overdue_over_90
    FROM (SELECT *, status IN ('defaulted', 'written_off', 'restructured') AS soured FROM build_loans)
    WHERE start_date IS NOT NULL
    GROUP BY ALL
)
SELECT country, vintage, loans, lent AS principal_usd, npl_loans, npl_usd, 100 * npl_usd / nullif(lent, 0) AS npl_rate_pct,
       overdue_1_30, overdue_31_90, overdue_over_90
FROM quarters
