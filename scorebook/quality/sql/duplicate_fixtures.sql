SELECT match_number, min(match_number) OVER fixture AS kept_match_number, count(*) OVER fixture AS copies,
       stg_file_hashkey = arg_min(stg_file_hashkey, match_number) OVER fixture AS same_content,
       (SELECT count(*) FROM match_deliveries WHERE match_id = match_number) AS delivery_rows
FROM match_headers
WHERE match_date IS NOT NULL AND first_team IS NOT NULL AND second_team IS NOT NULL
WINDOW fixture AS (PARTITION BY event_name, match_date, season_match_number, list_sort([first_team, second_team]))
QUALIFY match_number > kept_match_number
