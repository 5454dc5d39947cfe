SELECT stg_file_name, stg_file_row_number, stg_modified_ts, generate_subscripts(info.dates, 1) AS day_no,
       unnest(info.dates) AS written
FROM match_raw
