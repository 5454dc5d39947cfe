SELECT team_name AS team_a, opponent AS team_b, count(*) AS matches, count(*) FILTER (winner = team_name) AS wins_a,
       count(*) FILTER (winner = opponent) AS wins_b, matches - wins_a - wins_b AS undecided,
       first(match_number ORDER BY match_date DESC NULLS LAST, match_number DESC) AS last_match_number,
       first(winner ORDER BY match_date DESC NULLS LAST, match_number DESC) AS last_winner
FROM (${team_appearances})
WHERE team_name < opponent
GROUP BY team_name, opponent
