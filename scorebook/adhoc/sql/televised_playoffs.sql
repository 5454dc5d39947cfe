SELECT match_number, match_date, first_team, second_team, tv_umpire
FROM match_headers
WHERE season_match_number IS NULL AND tv_umpire IS NOT NULL
