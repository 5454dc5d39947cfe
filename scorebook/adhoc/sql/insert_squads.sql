SELECT DISTINCT team, season::VARCHAR AS season, player_name, NULL::BIGINT AS shirt_number FROM match_players
