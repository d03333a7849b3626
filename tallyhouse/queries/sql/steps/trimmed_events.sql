SELECT row_no, trim(coalesce(COLUMNS(* EXCLUDE (row_no, metadata)), ''), WHITE_SPACE) FROM app_events
