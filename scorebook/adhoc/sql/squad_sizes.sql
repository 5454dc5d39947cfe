SELECT stg_file_name, stg_file_row_number, stg_modified_ts, unnest(map_keys(info.players)) AS team,
       coalesce(len(unnest(map_values(info.players))), 0) AS players
FROM match_raw
