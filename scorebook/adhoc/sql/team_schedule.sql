SELECT first_team AS team_name, match_number, match_date FROM match_headers
UNION ALL
SELECT second_team, match_number, match_date FROM match_headers
