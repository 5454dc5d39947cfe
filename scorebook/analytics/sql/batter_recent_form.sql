SELECT batter, match_id, innings_no, match_date, runs, row_number() OVER career - 1 AS prior_innings,
       (sum(runs) OVER career - runs)::BIGINT AS prior_runs,
       avg(runs) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS form
FROM (${innings_scores}) JOIN match_headers ON match_number = match_id
WHERE match_date IS NOT NULL
WINDOW career AS (PARTITION BY batter ORDER BY match_date, match_id, innings_no)
