SELECT DISTINCT venue, string_split(venue, ',')[1] AS ground, venue[strpos(venue, ',') + 1:] AS remark
FROM match_headers
WHERE venue LIKE '%,%'
