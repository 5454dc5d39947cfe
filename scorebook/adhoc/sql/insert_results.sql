SELECT match_number, year(match_date)::VARCHAR AS season, winner FROM match_headers
WHERE winner IN (first_team, second_team)
