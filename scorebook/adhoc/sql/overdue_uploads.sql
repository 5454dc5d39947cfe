SELECT match_number, match_date + 1 AS due, stg_modified_ts FROM match_headers WHERE stg_modified_ts::DATE > due
