WITH checked AS (
    SELECT stg_file_name, stg_file_row_number, stg_modified_ts, innings_no, over_pos, ball_no,
           ball.runs.batter + ball.runs.extras + ball.runs.total IS NULL AS missing_runs,
           ball.runs.total <> ball.runs.batter + ball.runs.extras AS total_mismatch,
           ball.runs.extras <> coalesce(list_sum(map_values(ball.extras)), 0) AS extras_mismatch,
           list_bool_or([wicket.player_out IS NOT NULL AND wicket.player_out IS DISTINCT FROM ball.batter
                         AND wicket.player_out IS DISTINCT FROM ball.non_striker
                             FOR wicket IN ball.wickets]) AS stranger_out
    FROM (${document_balls})
)
SELECT DISTINCT * EXCLUDE (applies)
FROM (UNPIVOT checked ON missing_runs, total_mismatch, extras_mismatch, stranger_out INTO NAME problem VALUE applies)
WHERE applies
