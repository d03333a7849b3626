SELECT currency, CAST(date_trunc('month', date) AS DATE) AS month_start, coalesce(origin, 'outside') AS origin,
       count(*) AS txn_count, CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28, 2)) AS volume_usd
FROM build_transactions LEFT JOIN build_fx_rates USING (currency, date)
WHERE currency IN ('ARS', 'UYU')
GROUP BY ALL
