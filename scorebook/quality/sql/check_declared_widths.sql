WITH measures(measure, digits) AS (
    VALUES ('overs_played', 2), ('bowls_played', 3), ('extra_bowls_played', 3), ('extra_runs_scored', 3),
           ('fours', 3), ('sixes', 3), ('total_score', 3), ('wicket_lost', 2)
), declared(table_name, column_name, declared_width) AS (
    SELECT 'match_fact', measure || unnest(['_by_team_a', '_by_team_b']), digits::BIGINT FROM measures
    UNION ALL SELECT 'match_fact', unnest(['season_match', 'total_overs', 'balls_per_over']), unnest([3, 3, 1])
    UNION ALL SELECT 'delivery_fact', unnest(['extya_type', 'player_out', 'player_out_kind']), 255
), widths AS (
    SELECT column_name, length(abs(number)::VARCHAR) AS width
    FROM (UNPIVOT (${match_fact}) ON COLUMNS(* EXCLUDE (toss_decision,
        match_result)) INTO NAME column_name VALUE number)
    UNION ALL
    SELECT column_name, length(label)
    FROM (UNPIVOT (${delivery_fact}) ON extya_type, player_out, player_out_kind INTO NAME column_name VALUE label)
)
SELECT declared.*, count(*) FILTER (width > declared_width) AS violations, max(width) AS widest
FROM declared LEFT JOIN widths USING (column_name)
GROUP BY ALL
