SELECT DISTINCT ON (event_id) *
FROM event_rows
WHERE row_no NOT IN (SELECT row_no FROM reject_malformed_events)
ORDER BY event_id, row_no DESC
