WITH written AS (
    SELECT file_name, file_row, left(document ->> '$.info.dates[0]', 10) AS day,
           [CASE WHEN team NOT IN ('', 'null', e'I\n') THEN team END
               FOR team IN json_extract_string(document, '$.info.teams[*]')] AS teams
    FROM (${checked_documents})
    WHERE reason IS NULL
)
SELECT file_name, file_row,
       CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') THEN try_cast(day AS DATE) END AS match_date,
       teams[1] AS first_team, teams[2] AS second_team
FROM written
