SELECT match_id, max(if(team_name = first_team, over_no, 0)) AS last_over_a,
       max(if(team_name = second_team, over_no, 0)) AS last_over_b
FROM (${marked_deliveries}) JOIN match_headers ON match_number = match_id
WHERE is_ball
GROUP BY match_id
