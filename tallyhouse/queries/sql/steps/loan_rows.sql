SELECT t.row_no, t.loan_id, t.customer_ref AS customer_id, t.country, t.currency, parsed_amount AS principal,
       rate.parsed_number AS interest_rate, CAST(term.parsed_number AS INT) AS term_months,
       starts.parsed_date AS start_date, ends.parsed_date AS end_date, code AS status,
       CAST(overdue.parsed_number AS INT) AS days_overdue, lower(t.collateral) AS collateral,
       code <> lower(t.status) AS status_corrected
FROM trimmed_loans t
JOIN loan_records r ON r.row_no = t.row_no
JOIN conform_loan_status s ON s.raw_value = coalesce(r.status, '')
JOIN standardize_amounts a ON a.row_no = t.row_no AND a.field = 'loan_records.principal'
JOIN parsed_dates starts ON starts.row_no = t.row_no AND starts.field = 'loan_records.start_date'
JOIN parsed_dates ends ON ends.row_no = t.row_no AND ends.field = 'loan_records.end_date'
JOIN parsed_numbers rate ON rate.row_no = t.row_no AND rate.field = 'loan_records.interest_rate'
JOIN parsed_numbers term ON term.row_no = t.row_no AND term.field = 'loan_records.term_months'
JOIN parsed_numbers overdue ON overdue.row_no = t.row_no AND overdue.field = 'loan_records.days_overdue'
