WITH counts(check_name, expected, actual) AS (
    SELECT 'match_details_clean', (SELECT count(*) FROM match_raw), count(*) FROM (${match_details_clean})
    UNION ALL
    SELECT 'player_roster_clean',
           (SELECT coalesce(sum(len(flatten(map_values(info.players)))), 0)::BIGINT FROM match_raw), count(*)
    FROM (${player_roster_clean})
    UNION ALL SELECT 'delivery_clean', (SELECT count(*) FROM (${document_balls})), count(*) FROM (${delivery_clean})
    UNION ALL SELECT 'match_fact', (SELECT count(*) FROM match_headers), count(*) FROM (${match_fact})
    UNION ALL SELECT 'delivery_fact', (SELECT count(*) FROM match_deliveries), count(*) FROM (${delivery_fact})
    UNION ALL SELECT 'delivery_fact_corrected', (SELECT count(*) FROM match_deliveries), count(*)
    FROM (${delivery_fact_corrected})
)
SELECT *, actual - expected AS difference FROM counts
