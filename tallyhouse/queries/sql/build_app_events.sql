SELECT * EXCLUDE (row_no, ts, country) FROM event_details
