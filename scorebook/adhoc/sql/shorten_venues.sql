SELECT match_number, string_split(venue, ',')[1] AS venue FROM match_headers
