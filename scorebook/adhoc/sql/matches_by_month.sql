SELECT year(match_date) AS year, quarter(match_date) AS quarter, month(match_date) AS month, count(*) AS matches
FROM match_headers
GROUP BY ALL
