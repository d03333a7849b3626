SELECT field, raw_value, parsed_number, outcome, count(*) AS row_count FROM parsed_numbers GROUP BY ALL
