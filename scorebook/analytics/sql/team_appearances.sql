-- Each match between two different teams, once for either side.
SELECT *, unnest([first_team, second_team]) AS team_name, unnest([second_team, first_team]) AS opponent
FROM match_headers
WHERE first_team <> second_team
