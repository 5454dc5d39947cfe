SELECT file_name AS stg_file_name, file_row AS stg_file_row_number, content_key AS stg_file_hashkey,
       modified_ts AS stg_modified_ts, len(json_keys(document, '$.info')) AS info_keys,
       json_array_length(document, '$.innings')::BIGINT AS innings_count
FROM (${checked_documents})
WHERE reason IS NULL
