-- What every batter made in each innings.
SELECT batter, match_id, innings_no, count(*) AS balls, coalesce(sum(runs), 0)::BIGINT AS runs,
       count(*) FILTER (runs IN (4, 5)) AS fours, count(*) FILTER (runs > 5) AS sixes
FROM match_deliveries
WHERE extra_no = 1 AND wicket_no = 1
GROUP BY batter, match_id, innings_no
