-- The rows of match_raw with the day of the match.
SELECT *, try_cast(regexp_extract(info.dates[1], '^\d{4}-\d\d-\d\d') AS DATE) AS match_date FROM match_raw
