SELECT * FROM conform_country
UNION ALL SELECT * FROM conform_segment
UNION ALL SELECT * FROM conform_loan_status
UNION ALL SELECT * FROM conform_ticket_category
