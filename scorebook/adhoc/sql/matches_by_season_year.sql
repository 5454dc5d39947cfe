SELECT season[:4] AS year, season, count(*) AS matches FROM match_headers GROUP BY ALL
