WITH ordered AS (
    SELECT team_name, match_date, winner IS NOT DISTINCT FROM team_name AS is_win,
           row_number() OVER (PARTITION BY team_name ORDER BY match_date, match_number) AS position
    FROM (${team_appearances})
    WHERE match_date IS NOT NULL
), runs AS (
    SELECT *, position - max(if(is_win, 0, position)) OVER (PARTITION BY team_name ORDER BY position) AS run
    FROM ordered
), teams AS (
    SELECT team_name, list(match_date ORDER BY position) AS days, max(run) AS longest_streak,
           first(position ORDER BY run DESC, position) AS ends_at, arg_max(run, position) AS current_streak
    FROM runs
    GROUP BY team_name
)
SELECT team_name, len(days) AS matches, longest_streak,
       if(longest_streak > 0, days[ends_at - longest_streak + 1], NULL) AS streak_start,
       if(longest_streak > 0, days[ends_at], NULL) AS streak_end, current_streak
FROM teams
