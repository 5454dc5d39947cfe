WITH match_uses AS (
    SELECT 'player_match' AS check_name, match_number FROM match_players
    UNION ALL SELECT 'delivery_match', match_id FROM match_deliveries
), team_uses AS (
    SELECT 'delivery_team' AS check_name, team_name FROM match_deliveries
    UNION ALL SELECT unnest(['toss_team', 'winner_team']), unnest([toss_winner, winner]) FROM match_headers
), player_uses AS (
    SELECT unnest(['bowler', 'batter', 'non_striker']) AS check_name, season,
           unnest([bowler, batter, non_striker]) AS player_name
    FROM match_deliveries
), orphans AS (
    SELECT check_name, match_number::VARCHAR AS missing_key FROM match_uses ANTI JOIN match_headers USING (match_number)
    UNION ALL SELECT check_name, team_name FROM team_uses ANTI JOIN (${team_dim}) USING (team_name)
    UNION ALL SELECT check_name, season || '|' || player_name
    FROM player_uses ANTI JOIN match_players USING (season, player_name)
)
SELECT check_name, missing_key, count(*) AS child_rows FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
