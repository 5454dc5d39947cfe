SELECT key_name, token, count(*) AS documents
FROM (
    SELECT unnest(json_keys(document, '$.info')) AS key_name, unnest(document ->> '$.info.*') AS token
    FROM (${checked_documents})
    WHERE reason IS NULL
)
WHERE token IN ('', 'null', e'I\n')
GROUP BY ALL
