SELECT match_type, isodow(match_date) AS weekday, count(*) AS matches FROM match_headers GROUP BY ALL
