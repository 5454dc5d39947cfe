SELECT match_number, toss_winner,
       CASE WHEN winner = toss_winner THEN 'won'
            WHEN winner IN (first_team, second_team) AND toss_winner IN (first_team, second_team)
                THEN 'lost' END AS outcome
FROM match_headers
