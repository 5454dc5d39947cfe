WITH counted AS (
    SELECT file_name, max(file_row) AS found, count(*) FILTER (reason IS NULL) AS fine FROM (${checked_documents})
    GROUP BY file_name
)
SELECT file_name, modified_ts, strlen(file_text) AS size_bytes, coalesce(found, 0) AS documents,
       coalesce(fine, 0) AS loaded,
       CASE WHEN loaded = 0 THEN 'failed' WHEN loaded = documents THEN 'loaded' ELSE 'partial' END AS load_status,
       nullif(min(file_name) OVER (PARTITION BY file_text), file_name) AS copy_of
FROM match_files LEFT JOIN counted USING (file_name)
