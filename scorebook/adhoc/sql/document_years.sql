SELECT stg_file_name, stg_file_row_number, stg_modified_ts, match_date, season_year FROM (${numbered_documents})
