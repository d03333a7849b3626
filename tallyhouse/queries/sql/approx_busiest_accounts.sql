SELECT lower(channel) AS channel, acc_num AS account_id,
       CAST(sum(count(*)) OVER (PARTITION BY lower(channel)) AS BIGINT) AS channel_rows, count(*) AS approx_rows
FROM trimmed_ledger
GROUP BY lower(channel), acc_num
QUALIFY 1000 * approx_rows >= channel_rows
