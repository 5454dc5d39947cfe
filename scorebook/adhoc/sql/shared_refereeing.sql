SELECT stg_file_name, stg_file_row_number, stg_modified_ts,
       translate(array_to_string(info.officials.match_referees, ','), '"[]', '') AS referees
FROM match_raw
WHERE list_count(info.officials.match_referees) > 1
