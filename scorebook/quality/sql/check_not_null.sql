WITH balls AS (
    SELECT season_label, team_name, over_no, ball.bowler, ball.batter, ball.non_striker FROM (${document_balls})
), counted AS (
    SELECT 'match_headers' AS table_name, count(*) AS checked_rows,
           unnest(['season', 'match_date', 'match_type', 'match_refree', 'umpire1', 'umpire2', 'first_team',
                   'second_team', 'venue', 'city', 'matach_result']) AS column_name,
           unnest([count(season), count(match_date), count(match_type), count(match_refree), count(umpire1),
               count(umpire2),
                   count(first_team), count(second_team), count(venue), count(city), count(matach_result)]) AS filled
    FROM match_headers
    UNION ALL
    SELECT 'match_raw', count(*), unnest(['season', 'team', 'over', 'bowler', 'batter', 'non_striker']),
           unnest([count(season_label), count(team_name), count(over_no), count(bowler), count(batter),
               count(non_striker)])
    FROM balls
)
SELECT table_name, column_name, checked_rows, checked_rows - filled AS null_rows, checked_rows = filled AS passed
FROM counted
