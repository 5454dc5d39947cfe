-- All the scores whose quantiles are estimated for a match type and season.
SELECT match_type, season, list(runs) AS scores FROM (${innings_scores}) JOIN match_headers ON match_number = match_id
GROUP BY ALL
