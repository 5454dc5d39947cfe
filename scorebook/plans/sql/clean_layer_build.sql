WITH match_headers AS (${match_details_clean}),
players AS (SELECT match_number, count(*) AS kept FROM (${player_roster_clean}) GROUP BY ALL),
deliveries AS (SELECT match_id AS match_number, count(*) AS kept, min(delivery_id) AS first_id FROM (${delivery_clean})
    GROUP BY ALL),
listed AS (SELECT match_number, len(flatten(map_values(info.players))) AS found FROM (${numbered_documents})),
bowled AS (
    SELECT match_number, sum(greatest(cardinality(ball.extras)::BIGINT, 1) * greatest(len(ball.wickets), 1)) AS found
    FROM (${document_balls}) GROUP BY ALL
)
SELECT match_number, stg_file_name, play_offs, venue, city, tv_umpire,
       coalesce(players.kept, 0) AS player_rows, coalesce(deliveries.kept, 0) AS delivery_rows,
       first_id AS first_delivery_id,
       (coalesce(listed.found, 0) + coalesce(bowled.found, 0) - player_rows - delivery_rows)::BIGINT AS rejected_rows
FROM (${prepared_matches})
LEFT JOIN players USING (match_number)
LEFT JOIN deliveries USING (match_number)
LEFT JOIN listed USING (match_number)
LEFT JOIN bowled USING (match_number)
