SELECT (3 - bit_count(grouping(team_name, season, phase)))::BIGINT AS depth, team_name, season, phase,
       count(*) FILTER (is_ball) AS balls, coalesce(sum(runs) FILTER (is_ball), 0)::BIGINT AS runs,
       count(*) FILTER (is_wicket) AS wickets,
       sum(if(extra_type = 'wides', given, 0))::BIGINT AS wides,
       sum(if(extra_type = 'noballs', given, 0))::BIGINT AS noballs,
       sum(if(extra_type = 'byes', given, 0))::BIGINT AS byes,
       sum(if(extra_type = 'legbyes', given, 0))::BIGINT AS legbyes,
       sum(given)::BIGINT - wides - noballs - byes - legbyes AS other_extras
FROM (
    SELECT *, CASE WHEN over_no < 6 THEN 'powerplay' WHEN over_no < 15 THEN 'middle' ELSE 'death' END AS phase,
           if(wicket_no = 1, coalesce(extra_runs, 0), 0) AS given
    FROM (${marked_deliveries})
)
GROUP BY ROLLUP (team_name, season, phase)
HAVING count(*) > 0
