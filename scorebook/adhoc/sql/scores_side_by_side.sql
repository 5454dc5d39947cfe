SELECT match_id, sum(if(team_name = first_team, total, 0))::BIGINT AS score_a,
       sum(if(team_name = second_team, total, 0))::BIGINT AS score_b
FROM (${marked_deliveries}) JOIN match_headers ON match_number = match_id
WHERE is_ball
GROUP BY match_id
