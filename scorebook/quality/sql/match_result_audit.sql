WITH balls AS (FROM (${first_deliveries}) WHERE extra_no = 1 AND wicket_no = 1), scored AS (
    SELECT match_number, matach_result, winner, first_team, second_team,
           (sum(coalesce(total, 0)) FILTER (team_name = first_team))::BIGINT AS score_a,
           (sum(coalesce(total, 0)) FILTER (team_name = second_team))::BIGINT AS score_b
    FROM match_headers LEFT JOIN balls ON match_id = match_number AND (innings_no <= 2 OR match_type = 'MDM')
    GROUP BY match_number, matach_result, winner, first_team, second_team
)
SELECT match_number, matach_result, winner, score_a, score_b,
       CASE sign(score_a - score_b) WHEN 1 THEN first_team WHEN -1 THEN second_team END AS leader,
       CASE WHEN coalesce(matach_result, '') NOT IN ('Result Declared', 'Tie') THEN 'undecided'
            WHEN matach_result <> 'Tie' AND (winner = first_team OR winner = second_team) IS NOT TRUE THEN 'unknown_winner'
            WHEN score_a + score_b IS NULL THEN 'missing_scores'
            WHEN if(matach_result = 'Tie', score_a = score_b, winner = leader) THEN 'agrees'
            ELSE 'differs'
       END AS verdict
FROM scored
