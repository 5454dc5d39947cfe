SELECT sheet_id, nullif(COLUMNS(* EXCLUDE (sheet_id, updated_ts)), '\N') AS "\0", updated_ts FROM venue_sheets
