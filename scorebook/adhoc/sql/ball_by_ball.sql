SELECT delivery_id, coalesce(extra_runs, 0) AS extra_runs, coalesce(extra_type, 'None') AS extra_type,
       coalesce(player_out, 'None') AS player_out
FROM match_deliveries
