WITH innings AS (
    SELECT season, coalesce(sum(total), 0)::BIGINT AS runs FROM (${marked_deliveries}) WHERE is_ball
    GROUP BY season, match_id, innings_no
)
SELECT season, max(runs) AS highest, highest - min(runs) AS spread FROM innings GROUP BY season
