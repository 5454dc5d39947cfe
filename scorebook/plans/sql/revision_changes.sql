WITH listed AS (
    SELECT *, flatten([one_over.deliveries FOR one_over IN flatten([each.overs FOR each IN innings])]) AS balls
    FROM match_raw
), fields AS (
    SELECT DISTINCT stg_file_name, stg_file_row_number, stg_modified_ts,
           unnest(['venue', 'city', 'winner', 'result', 'balls', 'runs']) AS field_name,
           unnest([info.venue, info.city, info.outcome.winner, info.outcome.result, len(balls)::VARCHAR,
                   coalesce(list_sum([ball.runs.total FOR ball IN balls]), 0)::VARCHAR]) AS new_value
    FROM listed
)
SELECT stg_file_name, stg_file_row_number, stg_modified_ts, lag(stg_modified_ts) OVER versions AS previous_ts,
       field_name, lag(new_value) OVER versions AS old_value, new_value
FROM fields
WINDOW versions AS (PARTITION BY stg_file_name, stg_file_row_number, field_name ORDER BY stg_modified_ts)
QUALIFY previous_ts IS NOT NULL AND old_value IS DISTINCT FROM new_value
