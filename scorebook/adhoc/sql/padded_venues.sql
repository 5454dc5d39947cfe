SELECT DISTINCT venue, trim(venue, ' ') AS trimmed FROM match_headers WHERE venue <> trimmed
