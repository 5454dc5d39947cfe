SELECT match_number, season, winner FROM match_headers
