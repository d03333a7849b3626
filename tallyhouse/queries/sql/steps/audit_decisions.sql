-- The audit trail without its free wording.
SELECT source, row_no, reason AS rule, '' AS field, 'WARN' AS level FROM quarantine_rejects
UNION ALL SELECT split_part(field, '.', 1), row_no, 'malformed_number', split_part(field, '.', 2), 'WARN'
          FROM parsed_numbers WHERE outcome = 'malformed'
UNION ALL SELECT 'call_tickets', row_no, 'unparseable_date', split_part(field, '.', 2), 'WARN'
          FROM ticket_times WHERE outcome = 'unparseable'
UNION ALL SELECT split_part(field, '.', 1) AS extract_name, row_no, 'unparseable_date', split_part(field, '.', 2), 'WARN'
          FROM standardize_dates
          WHERE outcome = 'unparseable' AND CASE extract_name
              WHEN 'core_customers' THEN row_no IN (SELECT row_no FROM dedup_keep_first JOIN build_customers USING (customer_id))
              WHEN 'app_events' THEN row_no NOT IN (SELECT row_no FROM reject_malformed_events)
              ELSE true END
UNION ALL SELECT source, row_no, 'duplicate_removed', '', 'INFO' FROM superseded_rows
UNION ALL SELECT 'crm_records', row_no, 'identity_reconstructed', '', 'INFO' FROM build_crm WHERE match_method = 'reconstructed'
UNION ALL SELECT 'loan_records', row_no, 'status_corrected', '', 'INFO' FROM loan_rows WHERE status_corrected
