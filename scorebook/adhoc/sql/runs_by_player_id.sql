SELECT player_id, batter, season_name AS season, coalesce(sum(runs), 0)::BIGINT AS runs
FROM (${marked_deliveries}) AS balls
JOIN (${player_dim}) ON player_name = batter AND season_name = balls.season::VARCHAR
WHERE is_ball
GROUP BY player_id, batter, season_name
