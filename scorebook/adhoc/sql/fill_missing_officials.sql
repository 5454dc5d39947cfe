SELECT match_number, coalesce(COLUMNS(['match_refree', 'tv_umpire', 'umpire1', 'umpire2']), 'NA') AS "\0"
FROM match_headers
