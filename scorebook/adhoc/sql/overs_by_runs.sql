SELECT *, rank() OVER (PARTITION BY match_id, innings_no ORDER BY runs DESC) AS place
FROM (
    SELECT match_id, innings_no, over_no, coalesce(sum(total), 0)::BIGINT AS runs
    FROM (${marked_deliveries})
    WHERE is_ball
    GROUP BY ALL
)
