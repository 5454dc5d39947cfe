SELECT match_id, innings_no, over_no, ball_no, batter, runs
FROM (${marked_deliveries})
WHERE is_ball AND over_no BETWEEN 15 AND 19 AND runs >= 4
