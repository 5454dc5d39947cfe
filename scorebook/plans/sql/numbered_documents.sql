-- The rows of match_raw with their number in playing order and the year of their season.
SELECT *,
       row_number() OVER (
           ORDER BY match_date NULLS LAST, info.event.match_number NULLS LAST,
                    stg_file_name, stg_file_row_number, stg_modified_ts
       ) AS match_number,
       CASE WHEN regexp_matches(info.season, '^[0-9]{4}') THEN info.season[:4]::BIGINT END AS season_year
FROM (${dated_documents})
