WITH matches AS (
    SELECT event_name, season, match_date AS full_dt, match_number,
           (SELECT sum(total) FROM match_deliveries
               WHERE match_id = match_number AND extra_no = 1 AND wicket_no = 1) AS runs
    FROM match_headers
    WHERE event_name IS NOT NULL AND season IS NOT NULL AND match_date IS NOT NULL
), days AS (
    SELECT event_name, season, unnest(generate_series(min(full_dt), max(full_dt), INTERVAL 1 DAY))::DATE AS full_dt
    FROM matches
    GROUP BY event_name, season
), daily AS (
    SELECT event_name, season, full_dt, isodow(full_dt) > 5 AS isweekend, count(match_number) AS matches,
           coalesce(sum(runs), 0)::BIGINT AS runs
    FROM days LEFT JOIN matches USING (event_name, season, full_dt)
    GROUP BY event_name, season, full_dt
)
SELECT *, (sum(runs) OVER (PARTITION BY event_name, season ORDER BY full_dt ROWS 6 PRECEDING))::BIGINT AS runs_7d
FROM daily
