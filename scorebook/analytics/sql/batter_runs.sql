SELECT *, rank() OVER (PARTITION BY match_id ORDER BY runs DESC NULLS LAST) AS place
FROM (SELECT match_id, team_name, batter, sum(runs)::BIGINT AS runs FROM match_deliveries GROUP BY ALL)
