SELECT 'player_clean_tbl' AS table_name, 'match_number' AS column_name, count(*) AS violations
FROM match_players ANTI JOIN match_headers USING (match_number)
UNION ALL
SELECT 'delivery_clean_tbl', 'match_id', count(*)
FROM match_deliveries ANTI JOIN match_headers ON match_number = match_id
