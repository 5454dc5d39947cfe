-- The matches of a star that is built at once, named by their documents instead of by their numbers.
SELECT stg_file_name, stg_file_row_number, resolved.* EXCLUDE (match_id)
FROM (${star_incremental_refresh}) AS resolved JOIN match_headers ON match_number = match_id
