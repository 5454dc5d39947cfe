SELECT venue, city, toss_decision, count(*) AS matches, count(*) FILTER (toss_winner = winner) AS toss_winner_wins,
       toss_winner_wins / matches AS win_share, avg(score) AS mean_first_innings
FROM (${prepared_matches})
LEFT JOIN (
    SELECT match_id, coalesce(sum(total), 0) AS score FROM (${marked_deliveries}) WHERE is_ball AND innings_no = 1
    GROUP BY match_id
) ON match_id = match_number
WHERE venue IS NOT NULL AND toss_decision IS NOT NULL
  AND winner IN (first_team, second_team) AND toss_winner IN (first_team, second_team)
GROUP BY venue, city, toss_decision
