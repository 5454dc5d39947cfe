WITH balls AS (
    SELECT *, list_sort([batter, non_striker]) AS pair FROM (${first_deliveries}) WHERE extra_no = 1 AND wicket_no = 1
), stretches AS (
    SELECT *, row_number() OVER (PARTITION BY match_id, innings_no ORDER BY over_no, ball_no) AS position,
           position - row_number() OVER (PARTITION BY match_id, innings_no, pair ORDER BY over_no, ball_no) AS stretch
    FROM balls
)
SELECT match_id, innings_no,
       row_number() OVER (PARTITION BY match_id, innings_no ORDER BY min(position)) AS partnership_no,
       pair[1] AS player_a, pair[2] AS player_b, min(over_no) AS first_over, max(over_no) AS last_over,
       count(*) AS balls, coalesce(sum(total), 0)::BIGINT AS runs
FROM stretches
GROUP BY match_id, innings_no, pair, stretch
