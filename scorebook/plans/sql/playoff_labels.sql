WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY event_name, season, season_match_number IS NULL
               ORDER BY match_number) AS place,
           if(season IN ('2007/08', '2009'), ['SemiFinal_1', 'SemiFinal_2', 'Final'],
              ['Qualifier_1', 'Eliminator', 'Qualifier_2', 'Final']) AS stages
    FROM match_headers
)
SELECT match_number, event_name, season, season_match_number,
       coalesce(CASE WHEN season_match_number IS NULL AND season IS NOT NULL THEN stages[place] END, 'NA') AS play_offs
FROM ranked
