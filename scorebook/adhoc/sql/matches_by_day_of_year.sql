SELECT dayofyear(match_date) AS day_of_year, count(*) AS matches FROM match_headers GROUP BY ALL
