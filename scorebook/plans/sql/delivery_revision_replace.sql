SELECT DISTINCT stg_file_name, stg_file_row_number, stg_modified_ts, innings_no, over_pos, ball_no,
       ball.batter, ball.bowler, ball.runs.batter AS runs, ball.runs.total, coalesce(len(ball.wickets), 0) AS wickets
FROM (${document_balls})
SEMI JOIN (${match_revision_upsert}) USING (stg_file_name, stg_file_row_number, stg_modified_ts)
