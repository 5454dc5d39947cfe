SELECT DISTINCT dense_rank() OVER (ORDER BY match_type) AS match_type_id, match_type
FROM match_headers
WHERE match_type IS NOT NULL
