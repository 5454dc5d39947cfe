WITH complete AS (
    SELECT *, list_sort(map_entries(ball.extras)) AS extra_list
    FROM (${document_balls})
    WHERE season_year IS NOT NULL AND team_name IS NOT NULL AND over_no IS NOT NULL
      AND ball.bowler IS NOT NULL AND ball.batter IS NOT NULL AND ball.non_striker IS NOT NULL
), by_extra AS (
    SELECT *, unnest(generate_series(1, greatest(len(extra_list), 1))) AS extra_no FROM complete
), by_wicket AS (
    SELECT *, unnest(generate_series(1, greatest(len(ball.wickets), 1))) AS wicket_no FROM by_extra
), picked AS (
    SELECT *, extra_list[extra_no] AS extra, ball.wickets[wicket_no] AS wicket FROM by_wicket
)
SELECT row_number() OVER (ORDER BY match_number, innings_no, over_pos, ball_no, extra_no, wicket_no) AS delivery_id,
       match_number AS match_id, season_year AS season, team_name, innings_no, over_no, ball_no, extra_no, wicket_no,
       ball.bowler, ball.batter, ball.non_striker, ball.runs.batter AS runs, ball.runs.extras, ball.runs.total,
       extra.key AS extra_type, extra.value AS extra_runs, wicket.player_out, wicket.kind AS player_out_kind,
       if(wicket.fielders IS NULL, NULL,
           coalesce(array_to_string([each.name FOR each IN wicket.fielders], ','), '')) AS player_out_fielders,
       COLUMNS('^stg_')
FROM picked
