WITH spells AS (
    SELECT player_name, team, min(season) AS first_season, max(season) AS last_season,
           count(DISTINCT match_number) AS matches
    FROM (SELECT *, season - dense_rank() OVER (PARTITION BY player_name, team ORDER BY season) AS run
        FROM match_players)
    GROUP BY player_name, team, run
)
SELECT player_name, row_number() OVER (PARTITION BY player_name ORDER BY first_season, team) AS spell_no,
       * EXCLUDE (player_name), last_season = max(last_season) OVER (PARTITION BY player_name) AS is_latest
FROM spells
