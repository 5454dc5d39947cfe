SELECT stg_file_name, stg_file_row_number, stg_modified_ts,
       info.officials.umpires[1] AS umpire1, info.officials.umpires[2] AS umpire2, info.officials.umpires[3] AS umpire3
FROM match_raw
