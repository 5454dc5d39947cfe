-- The state of every decided twenty-over chase at the start of each over.
WITH balls AS (${marked_deliveries}), targets AS (
    SELECT match_id, coalesce(sum(total) FILTER (is_ball), 0) + 1 AS target FROM balls WHERE innings_no = 1
    GROUP BY match_id
), overs AS (
    SELECT DISTINCT match_id, over_no AS upcoming FROM balls WHERE innings_no = 2
)
SELECT match_id, upcoming AS over_no,
       (target - coalesce(sum(total) FILTER (is_ball AND balls.over_no < upcoming), 0))::BIGINT AS runs_needed,
       count(*) FILTER (is_wicket AND balls.over_no < upcoming) AS wickets_down,
       winner = min(team_name) AS chase_won, match_date < '2020-01-01' AS is_training
FROM overs JOIN targets USING (match_id) JOIN balls USING (match_id) JOIN match_headers ON match_number = match_id
WHERE innings_no = 2 AND match_type = 'T20' AND match_date IS NOT NULL AND winner IN (first_team, second_team)
GROUP BY match_id, upcoming, target, winner, match_date
