SELECT event_name, season, match_number, match_date,
       CASE winner WHEN first_team THEN first_team WHEN second_team THEN second_team END AS champion,
       CASE winner WHEN first_team THEN second_team WHEN second_team THEN first_team END AS runner_up
FROM match_headers
WHERE season_match_number IS NULL AND season IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_name, season
    ORDER BY match_number) = if(season IN ('2007/08', '2009'), 3, 4)
