WITH RECURSIVE spans AS (
    SELECT team, min(season) AS first_season, max(season) AS last_season FROM match_players GROUP BY team
), teams AS (
    SELECT team, first_season, last_season,
           list(DISTINCT player_name) FILTER (season = first_season) AS first_squad,
           list(DISTINCT player_name) FILTER (season = last_season) AS last_squad
    FROM spans JOIN match_players USING (team)
    GROUP BY team, first_season, last_season
), successors AS (
    SELECT DISTINCT ON (a.team) a.team, b.team AS successor, len(list_intersect(a.last_squad, b.first_squad)) AS shared_players
    FROM teams AS a JOIN teams AS b ON b.first_season > a.first_season AND b.first_season - a.last_season BETWEEN 0 AND 2
    WHERE 2 * shared_players > greatest(len(a.last_squad), len(b.first_squad))
    ORDER BY shared_players DESC, successor
), reached AS (
    SELECT team, team AS current_team FROM teams
    UNION ALL SELECT reached.team, successor FROM reached JOIN successors ON successors.team = current_team
)
SELECT spans.*, successor, shared_players, current_team
FROM spans LEFT JOIN successors USING (team) JOIN reached USING (team)
WHERE current_team NOT IN (SELECT team FROM successors)
