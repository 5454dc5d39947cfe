SELECT min(match_date) AS first_day, max(match_date) AS last_day FROM match_headers
