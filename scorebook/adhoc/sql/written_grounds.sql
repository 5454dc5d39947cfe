SELECT DISTINCT venue, city FROM match_headers
