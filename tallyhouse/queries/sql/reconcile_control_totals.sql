WITH raw AS (
    SELECT 'core_accounts' AS source, row_no, currency, opened_at AS date, balance AS amount FROM account_rows
    UNION ALL SELECT 'loan_records', row_no, currency, start_date, principal FROM loan_rows
    UNION ALL SELECT 'ledger_entries', t.row_no, coalesce(owner.currency, t.currency), CAST(parsed_ts AS DATE), parsed_amount
              FROM trimmed_ledger t
              JOIN standardize_amounts a ON a.row_no = t.row_no AND a.field = 'ledger_entries.amount'
              JOIN standardize_timestamps s ON s.row_no = t.row_no AND s.field = 'ledger_entries.txn_time'
              LEFT JOIN latest_accounts owner ON owner.account_id = acc_num
), fates AS (
    SELECT source, currency, date, amount, 'read' AS fate FROM raw
    UNION ALL SELECT source, currency, date, amount, 'quarantined' FROM raw JOIN quarantine_rejects USING (source, row_no)
    UNION ALL SELECT source, currency, date, amount, 'superseded' FROM raw JOIN superseded_rows USING (source, row_no)
    UNION ALL SELECT 'core_accounts', currency, opened_at, balance, 'stored' FROM build_accounts
    UNION ALL SELECT 'loan_records', currency, start_date, principal, 'stored' FROM build_loans
    UNION ALL SELECT 'ledger_entries', currency, date, amount, 'stored' FROM build_transactions
)
SELECT source, currency, coalesce(strftime(date, '%Y-%m'), '') AS month,
       count(*) FILTER (fate = 'read') AS rows_read, coalesce(sum(abs(amount)) FILTER (fate = 'read'), 0) AS amount_read,
       count(*) FILTER (fate = 'quarantined') AS rows_quarantined, coalesce(sum(abs(amount)) FILTER (fate = 'quarantined'), 0) AS amount_quarantined,
       count(*) FILTER (fate = 'superseded') AS rows_superseded, coalesce(sum(abs(amount)) FILTER (fate = 'superseded'), 0) AS amount_superseded,
       count(*) FILTER (fate = 'stored') AS rows_stored, coalesce(sum(abs(amount)) FILTER (fate = 'stored'), 0) AS amount_stored
FROM fates
GROUP BY ALL
