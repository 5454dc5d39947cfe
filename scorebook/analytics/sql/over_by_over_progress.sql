WITH overs AS (
    SELECT match_id, innings_no, over_no,
           coalesce(sum(total) FILTER (extra_no = 1 AND wicket_no = 1), 0)::BIGINT AS over_runs,
           count(player_out) FILTER (extra_no = 1) AS over_wickets
    FROM (${first_deliveries})
    GROUP BY ALL
), targets AS (
    SELECT match_id, 2 AS innings_no, sum(over_runs) + 1 AS target FROM overs WHERE overs.innings_no = 1
    GROUP BY match_id
)
SELECT overs.*, (sum(over_runs) OVER so_far)::BIGINT AS score, (sum(over_wickets) OVER so_far)::BIGINT AS wickets,
       if(target < score, 0, target - score)::BIGINT AS runs_needed
FROM overs LEFT JOIN targets USING (match_id, innings_no)
WINDOW so_far AS (PARTITION BY match_id, innings_no ORDER BY over_no)
