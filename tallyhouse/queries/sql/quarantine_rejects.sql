SELECT source, row_no, record_key, reason FROM reject_unknown_country
UNION SELECT source, row_no, record_key, reason FROM reject_unparseable_transactions
UNION SELECT source, row_no, record_key, reason FROM reject_malformed_events
UNION SELECT source, row_no, trim(record_key, WHITE_SPACE), 'orphan' FROM child_keys WHERE dangles
UNION SELECT 'fx_quotes', row_no, trim(coalesce(quote_date, ''), WHITE_SPACE), 'invalid_quote'
      FROM fx_quotes WHERE row_no NOT IN (SELECT row_no FROM valid_quotes)
