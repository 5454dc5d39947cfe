WITH parts AS (
    SELECT match_number AS match_id, 'header' AS kind FROM match_headers
    UNION ALL BY NAME SELECT match_number AS match_id, 'player' AS kind, [team, player_name] AS player
    FROM match_players
    UNION ALL BY NAME SELECT match_id, 'delivery' AS kind FROM match_deliveries
)
SELECT match_id, bool_or(kind = 'header') AS has_header, count(player) AS player_rows,
       count(DISTINCT player) AS distinct_players, count(*) FILTER (kind = 'delivery') AS delivery_rows,
       player_rows - 22 AS player_gap, delivery_rows - 240 AS delivery_gap
FROM parts
GROUP BY match_id
