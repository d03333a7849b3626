WITH changes AS (
    SELECT * FROM account_rows
    QUALIFY (customer_id, product, currency, balance, opened_at, status) IS DISTINCT FROM
            lag((customer_id, product, currency, balance, opened_at, status)) OVER (PARTITION BY account_id ORDER BY row_no)
)
SELECT account_id, CAST(row_number() OVER history AS INT) AS version_no, customer_id, product, currency, balance, opened_at,
       status, row_no AS valid_from_row, lead(row_no) OVER history AS valid_to_row
FROM changes
WINDOW history AS (PARTITION BY account_id ORDER BY row_no)
