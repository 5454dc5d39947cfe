SELECT DISTINCT dense_rank() OVER (ORDER BY umpire) AS umpire_id, umpire
FROM (SELECT unnest([umpire1, umpire2]) AS umpire FROM match_headers)
WHERE umpire IS NOT NULL
