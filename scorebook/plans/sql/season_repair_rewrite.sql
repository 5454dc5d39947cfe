SELECT season, count(*) AS rows_before, count(*) FILTER (is_kept) AS rows_after,
       coalesce(sum(runs) FILTER (is_kept), 0)::BIGINT AS runs_after,
       max(delivery_id) FILTER (is_kept) AS max_delivery_id, NOT bool_and(is_kept) AS rewritten
FROM (
    SELECT *, delivery_id = min(delivery_id) OVER (
        PARTITION BY season, match_id, innings_no, over_no, ball_no, extra_no, wicket_no
    ) AS is_kept
    FROM match_deliveries
)
GROUP BY season
