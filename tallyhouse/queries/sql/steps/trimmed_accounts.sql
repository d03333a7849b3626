SELECT row_no, trim(coalesce(COLUMNS(* EXCLUDE (row_no)), ''), WHITE_SPACE) FROM core_accounts
