SELECT player_name, count(*) AS wins
FROM (SELECT unnest(list_distinct(info.players[info.outcome.winner])) AS player_name FROM match_raw) GROUP BY ALL
