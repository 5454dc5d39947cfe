WITH players AS (SELECT player_id, player_name, season_name::BIGINT AS season FROM (${player_dim}))
SELECT delivery_id AS deleviry_id, match_id, team_id, bowler_id, batter_id, non_striker_id, over_no AS "over", runs,
       coalesce(extra_runs, 0) AS extra_runs, coalesce(extra_type, 'None') AS extya_type,
       coalesce(player_out, 'None') AS player_out, coalesce(player_out_kind, 'None') AS player_out_kind
FROM match_deliveries
JOIN (${team_dim}) USING (team_name)
JOIN players AS bowlers(bowler_id, bowler, season) USING (bowler, season)
JOIN players AS batters(batter_id, batter, season) USING (batter, season)
JOIN players AS partners(non_striker_id, non_striker, season) USING (non_striker, season)
