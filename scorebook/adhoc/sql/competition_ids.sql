SELECT DISTINCT dense_rank() OVER (ORDER BY event_name) AS event_id, event_name FROM match_headers
WHERE event_name IS NOT NULL
