SELECT extra.key AS extra_type, count(*) AS balls, sum(extra.value)::BIGINT AS runs
FROM (
    SELECT unnest(if(cardinality(ball.extras) > 0, map_entries(ball.extras), [NULL])) AS extra FROM (${document_balls})
)
GROUP BY ALL
