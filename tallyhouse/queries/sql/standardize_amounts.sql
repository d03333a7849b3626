WITH texts AS (
    SELECT 'ledger_entries.amount' AS field, row_no, amount AS text FROM trimmed_ledger
    UNION ALL SELECT 'core_accounts.saldo', row_no, saldo FROM trimmed_accounts
    UNION ALL SELECT 'loan_records.principal', row_no, principal FROM trimmed_loans
), stripped AS (
    SELECT field, row_no,
           text LIKE '-%' OR contains(text, 'DR') AS is_debit,
           trim(replace(replace(if(text LIKE '-%', text[2:], text), 'DR', ''), 'CR', ''), WHITE_SPACE) AS unmarked,
           trim(translate(regexp_replace(unmarked, '^[A-Z]{3}', ''), '$,', ''), WHITE_SPACE) AS bare,
           if(bare SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', TRY_CAST(bare AS DOUBLE), NULL) AS number
    FROM texts
)
SELECT field, row_no, if(isfinite(number), if(is_debit, -number, number), NULL) AS parsed_amount FROM stripped
