-- Every document of every file, or the file itself if it is not JSON, with the reason why it cannot load.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(file_text) THEN file_text::JSON END AS value FROM match_files
), listed AS (
    SELECT *, CASE WHEN json_type(value) = 'ARRAY' THEN value -> '$[*]' ELSE [value] END AS documents FROM parsed
), documents AS (
    SELECT file_name, modified_ts, sha256(file_text) AS content_key, value IS NOT NULL AS is_json,
           trim(file_text, e' \t\n\r') = '' AS is_blank,
           unnest(documents) AS document, generate_subscripts(documents, 1) AS place
    FROM listed
)
SELECT file_name, if(is_json, place, 0)::BIGINT AS file_row, modified_ts, content_key, document,
       CASE WHEN is_blank THEN 'empty_file'
            WHEN NOT is_json THEN 'invalid_json'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
            WHEN json_type(document, '$.meta') IS DISTINCT FROM 'OBJECT' THEN 'bad_meta'
            WHEN coalesce(json_type(document, '$.info'), 'NULL') = 'NULL' THEN 'bad_info'
            WHEN json_type(document, '$.innings') IS DISTINCT FROM 'ARRAY' THEN 'bad_innings'
       END AS reason
FROM documents
