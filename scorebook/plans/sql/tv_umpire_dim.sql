SELECT row_number() OVER (ORDER BY tv_umpire) AS tv_umpire_id, tv_umpire
FROM (SELECT DISTINCT coalesce(tv_umpire, 'NA') AS tv_umpire FROM match_headers)
