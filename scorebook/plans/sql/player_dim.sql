SELECT row_number() OVER (ORDER BY player_name, team_name, season_name) AS player_id, *
FROM (SELECT DISTINCT player_name, team AS team_name, season::VARCHAR AS season_name FROM match_players)
