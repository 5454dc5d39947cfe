SELECT winner FROM match_headers WHERE winner IN (first_team, second_team) UNION SELECT 'NA'
