-- Lays out the rows of "measures", one per match and side, beside the ids of their match.
SELECT ids.* EXCLUDE (toss_winner_team_id, toss_decision, match_result, winner_team_id, first_team, second_team),
       COLUMNS(a.* EXCLUDE (match_id, side)) AS "\0_by_team_a",
       COLUMNS(b.* EXCLUDE (match_id, side)) AS "\0_by_team_b",
       toss_winner_team_id, toss_decision, match_result, winner_team_id
FROM ids
JOIN measures AS a ON a.match_id = ids.match_id AND a.side = 1
JOIN measures AS b ON b.match_id = ids.match_id AND b.side = 2
