-- Every ball of every row of match_raw, with its list positions.
WITH each_innings AS (
    SELECT match_number, season_year, info.season AS season_label, COLUMNS('^stg_'),
           unnest(innings) AS one_innings, generate_subscripts(innings, 1) AS innings_no
    FROM (${numbered_documents})
), each_over AS (
    SELECT * EXCLUDE (one_innings), one_innings.team AS team_name,
           unnest(one_innings.overs) AS one_over, generate_subscripts(one_innings.overs, 1) AS over_pos
    FROM each_innings
)
SELECT * EXCLUDE (one_over), one_over."over" AS over_no,
       unnest(one_over.deliveries) AS ball, generate_subscripts(one_over.deliveries, 1) AS ball_no
FROM each_over
