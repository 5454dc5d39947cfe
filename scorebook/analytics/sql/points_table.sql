WITH batted AS (
    SELECT match_id, team_name AS team, coalesce(sum(total) FILTER (is_ball), 0) AS runs,
           count(*) FILTER (is_ball) - count(*) FILTER (is_fault) AS balls
    FROM (${marked_deliveries})
    WHERE innings_no IN (1, 2)
    GROUP BY match_id, team_name
), records AS (
    SELECT event_name, season, team_name, count(*) AS played, count(*) FILTER (winner = team_name) AS won,
           count(*) FILTER (winner = opponent) AS lost, played + won - lost AS points,
           if(sum(own.balls) > 0, 6 * sum(own.runs) / sum(own.balls), NULL) AS run_rate_for,
           if(sum(other.balls) > 0, 6 * sum(other.runs) / sum(other.balls), NULL) AS run_rate_against
    FROM (${team_appearances})
    LEFT JOIN batted AS own ON own.match_id = match_number AND own.team = team_name
    LEFT JOIN batted AS other ON other.match_id = match_number AND other.team = opponent
    WHERE season_match_number IS NOT NULL AND event_name IS NOT NULL AND season IS NOT NULL
    GROUP BY event_name, season, team_name
)
SELECT * EXCLUDE (run_rate_for, run_rate_against),
       rank() OVER (PARTITION BY event_name, season ORDER BY points DESC) AS place,
       run_rate_for, run_rate_against
FROM records
