SELECT match_number, season, winner, NULL::VARCHAR AS margin FROM match_headers
