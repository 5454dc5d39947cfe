SELECT table_name, count(id) AS row_count, count(DISTINCT id) AS distinct_ids, max(id) AS max_id
FROM (${star_rows})
GROUP BY table_name
