SELECT match_number, coalesce(nullif(play_offs, 'NA'), 'Match ' || season_match_number) AS title
FROM (${playoff_labels})
