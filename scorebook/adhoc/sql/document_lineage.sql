SELECT file_name, file_row, content_key AS stg_file_hashkey, modified_ts
FROM (${checked_documents})
WHERE reason IS NULL
