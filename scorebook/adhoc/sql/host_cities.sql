SELECT DISTINCT city FROM match_headers ORDER BY city NULLS LAST
