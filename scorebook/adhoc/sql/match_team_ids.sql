WITH teams AS (${team_dim})
SELECT match_number, team_a_id, team_b_id, toss_winner_team_id, winner_team_id
FROM match_headers
JOIN teams AS a(team_a_id, first_team) USING (first_team)
JOIN teams AS b(team_b_id, second_team) USING (second_team)
JOIN teams AS c(toss_winner_team_id, toss_winner) USING (toss_winner)
JOIN teams AS d(winner_team_id, winner) USING (winner)
