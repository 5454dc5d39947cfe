SELECT DISTINCT dense_rank() OVER (ORDER BY season) AS season_id, season FROM match_headers WHERE season IS NOT NULL
