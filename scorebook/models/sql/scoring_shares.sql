-- How often each batter with at least 60 balls scores nothing, a four and a six.
SELECT batter, count(*) AS balls, count(*) FILTER (coalesce(runs, 0) = 0) / balls AS dot_share,
       count(*) FILTER (runs IN (4, 5)) / balls AS four_share, count(*) FILTER (runs > 5) / balls AS six_share
FROM (${marked_deliveries})
WHERE is_ball
GROUP BY batter
HAVING balls >= 60
