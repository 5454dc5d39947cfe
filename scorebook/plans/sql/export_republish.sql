WITH early AS (
    WITH match_headers AS (FROM main.match_headers WHERE stg_modified_ts < '2016-01-01'),
         match_players AS (FROM main.match_players WHERE stg_modified_ts < '2016-01-01'),
         match_deliveries AS (FROM main.match_deliveries WHERE stg_modified_ts < '2016-01-01')
    FROM (${star_rows})
), published AS (
    SELECT publish_no, table_name, count(id) AS row_count, count(DISTINCT id) AS distinct_ids, max(id) AS max_id,
           list_sort(list(cells::VARCHAR) FILTER (id IS NOT NULL)) AS content
    FROM (SELECT unnest([1, 3])::BIGINT AS publish_no, * FROM early UNION ALL SELECT 2, * FROM (${star_rows}))
    GROUP BY publish_no, table_name
)
SELECT * EXCLUDE (content),
       publish_no = 1 OR content IS DISTINCT FROM lag(content) OVER (PARTITION BY table_name ORDER BY publish_no) AS rewritten
FROM published
