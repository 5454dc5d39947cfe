WITH objects AS (
    SELECT modified_ts, unnest(['root', 'meta', 'info']) AS parent,
           unnest([document, (document -> '$.meta'), (document -> '$.info')]) AS object
    FROM (${checked_documents})
    WHERE reason IS NULL
), members AS (
    SELECT modified_ts, parent, unnest(json_keys(object)) AS key_name, unnest(json_type(object, '$.*')) AS kind
    FROM objects
    WHERE json_type(object) = 'OBJECT'
)
SELECT parent, key_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(kind) END AS json_type,
       count(*) AS documents, min(modified_ts) AS first_seen, max(modified_ts) AS last_seen
FROM members
GROUP BY ALL
