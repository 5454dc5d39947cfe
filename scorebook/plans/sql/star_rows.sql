-- Every row of the twelve star tables as JSON, with its table and id. An empty table gives one row of nulls.
WITH anchor AS (SELECT 1)
SELECT 'date_dim' AS table_name, date_id AS id, to_json(t) AS cells FROM anchor LEFT JOIN (${date_dim}) AS t ON true
UNION ALL SELECT 'referee_dim', referee_id, to_json(t) FROM anchor LEFT JOIN (${referee_dim}) AS t ON true
UNION ALL SELECT 'tv_umpire_dim', tv_umpire_id, to_json(t) FROM anchor LEFT JOIN (${tv_umpire_dim}) AS t ON true
UNION ALL SELECT 'umpires_dim', umpire_id, to_json(t) FROM anchor LEFT JOIN (${umpires_dim}) AS t ON true
UNION ALL SELECT 'team_dim', team_id, to_json(t) FROM anchor LEFT JOIN (${team_dim}) AS t ON true
UNION ALL SELECT 'season_dim', season_id, to_json(t) FROM anchor LEFT JOIN (${season_dim}) AS t ON true
UNION ALL SELECT 'player_dim', player_id, to_json(t) FROM anchor LEFT JOIN (${player_dim}) AS t ON true
UNION ALL SELECT 'venue_dim', venue_id, to_json(t) FROM anchor LEFT JOIN (${venue_dim}) AS t ON true
UNION ALL SELECT 'match_type_dim', match_type_id, to_json(t) FROM anchor LEFT JOIN (${match_type_dim}) AS t ON true
UNION ALL SELECT 'play_off_dim', play_off_id, to_json(t) FROM anchor LEFT JOIN (${play_off_dim}) AS t ON true
UNION ALL SELECT 'match_fact', match_id, to_json(t) FROM anchor LEFT JOIN (${match_fact}) AS t ON true
UNION ALL SELECT 'delivery_fact', deleviry_id, to_json(t) FROM anchor LEFT JOIN (${delivery_fact}) AS t ON true
