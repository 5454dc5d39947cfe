WITH teams AS (${team_dim}), checked AS (
    SELECT match_number, stg_file_name,
           match_number NOT IN (SELECT match_id FROM match_deliveries) AS no_deliveries,
           COLUMNS(['season', 'match_date', 'match_type', 'match_refree', 'umpire1', 'umpire2', 'first_team',
                    'second_team', 'venue', 'city', 'matach_result']) IS NULL AS "\0",
           coalesce(toss_winner NOT IN (SELECT team_name FROM teams), true) AS toss_winner,
           coalesce(winner NOT IN (SELECT team_name FROM teams), true) AS winner
    FROM (${prepared_matches})
)
SELECT match_number, reason, stg_file_name
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (match_number, stg_file_name)) INTO NAME reason VALUE applies)
WHERE applies
