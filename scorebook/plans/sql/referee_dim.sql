SELECT DISTINCT dense_rank() OVER (ORDER BY match_refree) AS referee_id, match_refree AS refere
FROM match_headers
WHERE match_refree IS NOT NULL
