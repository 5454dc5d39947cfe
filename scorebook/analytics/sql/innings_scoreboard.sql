SELECT match_id, innings_no, first(team_name ORDER BY over_no DESC, ball_no DESC, delivery_id) AS team_name,
       count(*) FILTER (extra_no = 1 AND wicket_no = 1) AS balls,
       coalesce(sum(total) FILTER (extra_no = 1 AND wicket_no = 1), 0)::BIGINT AS score,
       count(player_out) FILTER (extra_no = 1) AS wickets,
       max(over_no) AS last_over, max([over_no, ball_no])[2] AS last_ball,
       first(batter ORDER BY over_no DESC, ball_no DESC, delivery_id) AS last_batter
FROM (${first_deliveries})
GROUP BY match_id, innings_no
