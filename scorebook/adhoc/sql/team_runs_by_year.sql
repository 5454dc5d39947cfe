SELECT team_name, season, (sum(runs) + sum(extras))::BIGINT AS runs FROM (${marked_deliveries}) WHERE is_ball
GROUP BY ALL
