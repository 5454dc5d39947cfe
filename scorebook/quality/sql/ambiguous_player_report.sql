WITH names AS (
    SELECT season, player_name, count(DISTINCT team) AS team_count,
           string_agg(DISTINCT team, '|' ORDER BY team) AS teams
    FROM match_players
    GROUP BY season, player_name
    HAVING team_count > 1
)
SELECT names.*, count(*) FILTER (batter = player_name) AS rows_as_batter,
       count(*) FILTER (bowler = player_name) AS rows_as_bowler,
       count(*) FILTER (non_striker = player_name) AS rows_as_non_striker, count(delivery_id) AS affected_rows
FROM names
LEFT JOIN match_deliveries AS played ON played.season = names.season AND player_name IN (batter, bowler, non_striker)
GROUP BY ALL
