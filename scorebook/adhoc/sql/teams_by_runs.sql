SELECT team_name, coalesce(sum(total), 0)::BIGINT AS runs FROM (${marked_deliveries}) WHERE is_ball GROUP BY ALL
ORDER BY 2 DESC, 1
