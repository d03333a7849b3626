SELECT row_no, coalesce(event_id, '') AS event_id, metadata.amount AS amount, metadata.duration_sec AS duration_sec,
       if(metadata.success, 1, 0) AS success
FROM app_events
