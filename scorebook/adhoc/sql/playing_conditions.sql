SELECT file_name, file_row, try_cast(document ->> '$.info.balls_per_over' AS BIGINT) AS balls_per_over,
       try_cast(document ->> '$.info.conditions.floodlit' AS BOOLEAN) AS floodlit,
       try_cast(document ->> '$.info.conditions.humidity' AS DOUBLE) AS humidity
FROM (${checked_documents})
WHERE reason IS NULL
