-- The exact numbers that the player sketches estimate.
SELECT coalesce(season::VARCHAR, 'all') AS scope, count(*) AS delivery_rows, count(DISTINCT batter) AS batters,
       count(DISTINCT bowler) AS bowlers, count(DISTINCT (batter, bowler)) AS pairs
FROM match_deliveries
GROUP BY ROLLUP (season)
