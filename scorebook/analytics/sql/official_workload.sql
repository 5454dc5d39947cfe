WITH duties AS (
    SELECT *, 'field' AS role, unnest([umpire1, umpire2]) AS official FROM match_headers
    UNION ALL SELECT *, 'tv', unnest(string_split(tv_umpire, ',')) FROM match_headers
    UNION ALL SELECT *, 'referee', unnest(string_split(match_refree, ',')) FROM match_headers
)
SELECT season, official, count(DISTINCT match_number) AS matches,
       count(DISTINCT match_number) FILTER (role = 'field') AS field_matches,
       count(DISTINCT match_number) FILTER (role = 'tv') AS tv_matches,
       count(DISTINCT match_number) FILTER (role = 'referee') AS referee_matches,
       min(match_date) AS first_date, max(match_date) AS last_date
FROM duties
WHERE official NOT IN ('', 'NA')
GROUP BY season, official
