SELECT row_number() OVER (ORDER BY load_no, player_name, team_name, season_name) AS player_id, *
FROM (
    SELECT player_name, team AS team_name, season::VARCHAR AS season_name,
           if(min(stg_modified_ts) < '2016-01-01', 1, 2)::BIGINT AS load_no
    FROM match_players
    GROUP BY player_name, team, season
)
