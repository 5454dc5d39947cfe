WITH files AS (
    SELECT if(modified_ts < '2016-01-01', 1, 2) AS first_run, count(stg_file_name) AS documents
    FROM match_files LEFT JOIN (${raw_load}) ON stg_file_name = file_name
    GROUP BY file_name, modified_ts
)
SELECT run_no,
       count(first_run) AS files_landed,
       count(*) FILTER (first_run = run_no) AS files_taken,
       count(*) FILTER (first_run = run_no AND documents = 0) AS files_without_rows,
       coalesce(sum(documents) FILTER (first_run = run_no), 0)::BIGINT AS rows_added,
       coalesce(sum(documents), 0)::BIGINT AS table_rows
FROM range(1, 4) AS runs(run_no) LEFT JOIN files ON first_run <= run_no
GROUP BY run_no
