SELECT * FROM parsed_dates WHERE field NOT LIKE 'call_tickets.%'
