SELECT match_number, match_date, first_team, second_team, event_name AS competition, overs * 6 AS balls_per_innings
FROM match_headers
