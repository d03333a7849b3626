WITH labelled AS (
    SELECT row_no, txn_id, concat_ws('|',
        if(row_no IN (SELECT row_no FROM fraud_source_flag), 'flagged_by_source', NULL),
        if(row_no IN (SELECT row_no FROM fraud_unusual_hour), 'unusual_hour_large_amount', NULL),
        if(row_no IN (SELECT row_no FROM fraud_round_amount), 'round_large_amount', NULL),
        if(row_no IN (SELECT row_no FROM fraud_velocity), 'velocity', NULL)
    ) AS fraud_reason
    FROM ledger_rows
)
SELECT row_no, txn_id, CAST(fraud_reason <> '' AS INT) AS fraud_flag, fraud_reason FROM labelled
