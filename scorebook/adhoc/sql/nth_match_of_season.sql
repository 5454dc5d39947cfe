SELECT event_name, season, match_number, match_date, first_team, second_team
FROM match_headers
QUALIFY rank() OVER (PARTITION BY event_name, season ORDER BY match_number) = 1
