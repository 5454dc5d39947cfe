WITH overs AS (
    SELECT season, bowler, count(*) FILTER (is_ball) - count(*) FILTER (is_fault) AS legal,
           coalesce(sum(runs) FILTER (is_ball), 0) + coalesce(sum(extra_runs) FILTER (is_fault), 0) AS conceded,
           count(*) FILTER (is_bowlers) AS taken
    FROM (${marked_deliveries})
    GROUP BY season, bowler, match_id, innings_no, over_no
)
SELECT season, bowler, sum(legal)::BIGINT AS legal_balls, sum(conceded)::BIGINT AS runs_conceded,
       sum(taken)::BIGINT AS wickets,
       count(*) FILTER (legal >= 6 AND conceded = 0) AS maidens,
       if(legal_balls > 0, 6 * runs_conceded / legal_balls, NULL) AS economy
FROM overs
GROUP BY season, bowler
