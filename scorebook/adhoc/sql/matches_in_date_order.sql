SELECT row_number() OVER (ORDER BY match_date NULLS LAST, match_number) AS position, match_number, match_date
FROM match_headers
