SELECT match_id, innings_no, over_no, ball_no, batter, match_date, venue
FROM (${marked_deliveries}) JOIN match_headers ON match_number = match_id
WHERE is_ball AND runs > 5
