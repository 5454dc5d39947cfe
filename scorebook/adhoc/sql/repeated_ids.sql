SELECT table_name, column_name, key_value, count(*) AS row_count
FROM (
    SELECT 'match_headers' AS table_name, 'match_number' AS column_name, match_number AS key_value FROM match_headers
    UNION ALL SELECT 'match_players', 'roster_id', roster_id FROM match_players
    UNION ALL SELECT 'match_deliveries', 'delivery_id', delivery_id FROM match_deliveries
    UNION ALL SELECT 'venue_rules', 'rule_id', rule_id FROM venue_rules
    UNION ALL SELECT 'venue_sheets', 'sheet_id', sheet_id FROM venue_sheets
)
GROUP BY table_name, column_name, key_value
HAVING row_count > 1 OR key_value IS NULL
