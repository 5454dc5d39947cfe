SELECT *, rank() OVER (PARTITION BY event_name, season ORDER BY runs DESC) AS place
FROM (
    SELECT event_name, season, batter, sum(runs)::BIGINT AS runs, sum(balls)::BIGINT AS balls,
           count(DISTINCT match_id) AS matches
    FROM (${innings_scores}) JOIN match_headers ON match_number = match_id
    WHERE event_name IS NOT NULL AND season IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 10
