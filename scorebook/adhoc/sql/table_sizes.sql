SELECT 'match_raw' AS table_name, count(*) AS row_count FROM match_raw
UNION ALL SELECT 'match_headers', count(*) FROM match_headers
UNION ALL SELECT 'match_players', count(*) FROM match_players
UNION ALL SELECT 'match_deliveries', count(*) FROM match_deliveries
