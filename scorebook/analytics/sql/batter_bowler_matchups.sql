SELECT batter, bowler, count(DISTINCT match_id) AS matches, count(*) FILTER (is_ball) AS balls,
       coalesce(sum(runs) FILTER (is_ball), 0)::BIGINT AS runs, count(*) FILTER (is_ball AND total = 0) AS dot_balls,
       count(*) FILTER (is_ball AND runs >= 4) AS boundaries,
       count(*) FILTER (is_bowlers AND player_out = batter) AS dismissals
FROM (${marked_deliveries})
GROUP BY batter, bowler
