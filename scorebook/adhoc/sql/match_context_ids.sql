SELECT match_number, season_id, referee_id, match_type_id
FROM match_headers
JOIN (${season_dim}) USING (season)
JOIN (${referee_dim}) ON refere = match_refree
JOIN (${match_type_dim}) USING (match_type)
