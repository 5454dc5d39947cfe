SELECT * FROM match_headers
