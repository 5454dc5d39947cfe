SELECT match_id, innings_no, over_no, ball_no, player_out, player_out_kind FROM (${marked_deliveries})
WHERE is_wicket AND NOT is_bowlers
