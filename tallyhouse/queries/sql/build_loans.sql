SELECT loan_id, customer_id, country, currency, principal, amount_usd AS principal_usd, interest_rate, term_months,
       start_date, end_date, status, days_overdue, collateral
FROM latest_loans JOIN conversions USING (row_no)
WHERE source = 'loan_records' AND customer_id IN (SELECT customer_id FROM build_customers)
