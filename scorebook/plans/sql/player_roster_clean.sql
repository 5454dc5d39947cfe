WITH teams AS (
    SELECT match_number, season_year, COLUMNS('^stg_'), unnest(map_entries(info.players)) AS side
    FROM (${numbered_documents})
), listed AS (
    SELECT *, unnest(side.value) AS name, generate_subscripts(side.value, 1) AS place FROM teams
)
SELECT row_number() OVER (ORDER BY match_number, side.key, place) AS roster_id, match_number, season_year AS season,
       side.key AS team, translate(name, '"[]', '') AS player_name, COLUMNS('^stg_')
FROM listed
WHERE season_year IS NOT NULL AND name IS NOT NULL
