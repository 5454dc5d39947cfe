SELECT match_number, match_date, first_team, second_team FROM match_headers
WHERE match_type = 'T20' AND team_type = 'club'
