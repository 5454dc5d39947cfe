WITH players AS (${player_dim})
SELECT fact.*
FROM (${delivery_fact}) AS fact
JOIN match_headers ON match_number = match_id
JOIN (${team_dim}) AS batting USING (team_id)
JOIN players AS bowlers ON bowlers.player_id = bowler_id
JOIN players AS batters ON batters.player_id = batter_id AND batters.team_name = batting.team_name
JOIN players AS partners ON partners.player_id = non_striker_id AND partners.team_name = batting.team_name
WHERE bowlers.team_name = CASE batting.team_name WHEN first_team THEN second_team WHEN second_team THEN first_team END
