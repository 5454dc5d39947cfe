WITH keys AS (
    SELECT 'match_raw' AS table_name, [stg_file_name, stg_file_row_number::VARCHAR] AS parts FROM match_raw
    UNION ALL SELECT 'match_players', [match_number::VARCHAR, team, player_name] FROM match_players
    UNION ALL SELECT 'match_deliveries', [match_id, innings_no, over_no, ball_no, extra_no, wicket_no]::VARCHAR[]
    FROM match_deliveries
    UNION ALL SELECT 'venue_sheets', [sheet_id::VARCHAR] FROM venue_sheets
)
SELECT table_name, array_to_string(parts, '|') AS key_text, count(*) AS row_count
FROM keys
GROUP BY table_name, parts
HAVING count(*) > 1
