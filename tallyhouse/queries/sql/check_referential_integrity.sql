SELECT child_table, fk_column, if(fk_column = 'account_id', 'dim_account', 'dim_customer') AS parent_table,
       count(row_no) AS checked_rows, count(*) FILTER (dangles) AS orphan_rows,
       count(DISTINCT parent_key) FILTER (dangles) AS orphan_keys
FROM (VALUES ('dim_account', 'customer_id'), ('fact_transactions', 'customer_id'), ('fact_transactions', 'account_id'),
             ('fact_loans', 'customer_id'), ('fact_support_tickets', 'customer_id'), ('fact_app_events', 'customer_id')
     ) foreign_keys (child_table, fk_column)
LEFT JOIN child_keys USING (child_table, fk_column)
GROUP BY ALL
