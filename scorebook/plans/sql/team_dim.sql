SELECT row_number() OVER (ORDER BY team_name = 'NA', team_name) AS team_id, team_name
FROM (SELECT unnest([first_team, second_team]) AS team_name FROM match_headers UNION SELECT 'NA')
WHERE team_name IS NOT NULL
