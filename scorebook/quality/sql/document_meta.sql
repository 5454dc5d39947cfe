WITH written AS (
    SELECT file_name, file_row, document -> '$.meta.data_version' AS version, document ->> '$.meta.created' AS created,
           (document -> '$.meta.revision')::VARCHAR AS revision
    FROM (${checked_documents})
    WHERE reason IS NULL
)
SELECT file_name, file_row,
       CASE WHEN regexp_full_match(version::VARCHAR, '-?\d+|".*"') AND (version ->> '$') NOT IN ('', 'null', e'I\n')
           THEN version ->> '$' END AS data_version,
       CASE WHEN regexp_full_match(created, '\d{4}-\d\d-\d\d') THEN try_cast(created AS DATE) END AS created,
       CASE WHEN regexp_full_match(revision, '-?\d+|"\d+"') THEN try_cast(trim(revision, '"') AS BIGINT) END AS revision
FROM written
