SELECT strftime(match_date, '%a') AS day_name, isodow(match_date) > 5 AS isweekend, count(*) AS matches
FROM match_headers GROUP BY ALL
