WITH each_innings AS (
    SELECT document -> '$.info.season' AS season, unnest(document -> '$.innings[*]') AS innings
    FROM (${checked_documents})
    WHERE reason IS NULL
), balls AS (
    SELECT [season, (innings -> '$.team')] AS labels, unnest(innings -> '$.overs[*].deliveries[*]') AS ball
    FROM each_innings
), typed AS (
    SELECT [CASE WHEN regexp_full_match(label::VARCHAR, '-?\d+|".*"') AND (label ->> '$') NOT IN ('', 'null', e'I\n')
               THEN label ->> '$' END
            FOR label IN labels] AS texts,
           [CASE WHEN regexp_full_match(number::VARCHAR, '-?\d+|"\d+"') THEN try_cast(number ->> '$' AS BIGINT) END
            FOR number IN list_prepend(json_extract(ball, '$.runs.batter'),
                json_extract(ball, '$.extras.*'))] AS numbers
    FROM balls
)
SELECT texts[1] AS season, texts[2] AS team, count(*) AS balls, coalesce(sum(numbers[1]), 0)::BIGINT AS batter_runs,
       coalesce(sum(list_sum(numbers[2:])), 0)::BIGINT AS extra_runs, count(*) - count(numbers[1]) AS unreadable_balls
FROM typed
GROUP BY 1, 2
