SELECT match_number, if(winner NOT IN (first_team, second_team), 'NA', winner) AS winner FROM match_headers
