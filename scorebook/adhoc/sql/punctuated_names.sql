SELECT DISTINCT written, translate(written, '"[]', '') AS stored
FROM (SELECT unnest(flatten(map_values(info.players))) AS written FROM match_raw)
WHERE stored <> written
