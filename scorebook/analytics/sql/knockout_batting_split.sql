SELECT batter, count(DISTINCT match_id) FILTER (is_playoff) AS playoff_matches,
       sum(if(is_playoff, balls, 0))::BIGINT AS playoff_balls, sum(if(is_playoff, runs, 0))::BIGINT AS playoff_runs,
       sum(if(is_playoff, 0, balls))::BIGINT AS other_balls, sum(if(is_playoff, 0, runs))::BIGINT AS other_runs
FROM (
    SELECT *, match_id IN (SELECT match_number FROM match_headers WHERE season_match_number IS NULL) AS is_playoff
    FROM (${innings_scores})
)
GROUP BY batter
