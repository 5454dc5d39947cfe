SELECT season, count(*) FILTER (runs IN (4, 5)) AS fours, count(*) FILTER (runs > 5) AS sixes
FROM (${marked_deliveries})
WHERE is_ball
GROUP BY season
