SELECT regexp_extract(file_name, '(.*)/', 1) AS folder, count(*) AS files, sum(strlen(file_text))::BIGINT AS size_bytes,
       max(modified_ts) AS last_upload
FROM match_files
GROUP BY folder
