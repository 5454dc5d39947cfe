SELECT COLUMNS('^stg_'), meta.revision, info.outcome.winner, info.venue,
       CASE WHEN stg_modified_ts < '2016-01-01' THEN 'kept'
            WHEN min(stg_modified_ts) OVER document < '2016-01-01' THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM match_raw
WINDOW document AS (PARTITION BY stg_file_name, stg_file_row_number)
QUALIFY row_number() OVER (document ORDER BY stg_modified_ts DESC) = 1
