SELECT t.row_no, acc_num AS account_id, cust_id AS customer_id, lower(producto) AS product, moneda AS currency,
       parsed_amount AS balance, parsed_date AS opened_at, upper(estado_cta) AS status
FROM trimmed_accounts t
JOIN standardize_amounts a ON a.row_no = t.row_no AND a.field = 'core_accounts.saldo'
JOIN parsed_dates d ON d.row_no = t.row_no AND d.field = 'core_accounts.apertura'
