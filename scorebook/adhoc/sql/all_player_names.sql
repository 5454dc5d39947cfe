SELECT player_name FROM match_players UNION SELECT unnest([bowler, batter, non_striker]) FROM match_deliveries
