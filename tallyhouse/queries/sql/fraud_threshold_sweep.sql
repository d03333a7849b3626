WITH amount_settings AS (
    SELECT * FROM unnest(['unusual_hour_large_amount', 'round_large_amount']) r (rule), unnest([1000, 2500, 5000, 10000]) t (threshold)
), speed_settings AS (
    SELECT * FROM unnest([3, 5, 8]) t (threshold), unnest([60, 600, 3600]) w (window_sec)
), spans AS (
    SELECT threshold, window_sec, row_no, account_id, amount_usd, epoch(ts) AS t,
           count(*) OVER (PARTITION BY threshold, window_sec, account_id ORDER BY epoch(ts)
                          RANGE BETWEEN CURRENT ROW AND window_sec FOLLOWING) AS ahead
    FROM clean_ledger, speed_settings
), rapid AS (
    SELECT * FROM spans
    QUALIFY max(ahead) OVER (PARTITION BY threshold, window_sec, account_id ORDER BY t
                             RANGE BETWEEN window_sec PRECEDING AND CURRENT ROW) >= threshold
), alerts AS (
    SELECT rule, threshold, 0 AS window_sec, row_no, account_id, amount_usd
    FROM amount_settings LEFT JOIN clean_ledger
      ON if(rule = 'round_large_amount', amount_usd % threshold = 0, hour(ts) BETWEEN 2 AND 4 AND amount_usd > threshold)
    UNION ALL
    SELECT 'velocity', threshold, window_sec, row_no, account_id, amount_usd
    FROM speed_settings LEFT JOIN rapid USING (threshold, window_sec)
)
SELECT rule, threshold, window_sec, count(row_no) AS flagged_rows, count(DISTINCT account_id) AS flagged_accounts,
       CAST(coalesce(sum(amount_usd), 0) AS DECIMAL(28, 2)) AS exposure_usd
FROM alerts
GROUP BY ALL
