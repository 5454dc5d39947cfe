SELECT row_number() OVER (ORDER BY full_dt) AS date_id, full_dt, day(full_dt) AS day, month(full_dt) AS month,
       year(full_dt) AS year, quarter(full_dt) AS quarter, isodow(full_dt) AS dayofweek, day(full_dt) AS dayofmonth,
       dayofyear(full_dt) AS dayofyear, strftime(full_dt, '%a') AS dayofweekname, isodow(full_dt) > 5 AS isweekend
FROM (SELECT unnest(generate_series(min(match_date), max(match_date), INTERVAL 1 DAY))::DATE AS full_dt
    FROM match_headers)
