SELECT DISTINCT dense_rank() OVER (ORDER BY venue, city) AS venue_id, venue AS venue_name, city,
       NULL::VARCHAR AS state, NULL::VARCHAR AS country, NULL::VARCHAR AS continent, NULL::VARCHAR AS end_names,
       NULL::BIGINT AS capacity, NULL::VARCHAR AS pitch, NULL::BOOLEAN AS flood_light, NULL::DATE AS established_dt,
       NULL::VARCHAR AS playing_area, NULL::VARCHAR AS other_sports, NULL::VARCHAR AS curator,
       NULL::DECIMAL(10, 6) AS lattitude, NULL::DECIMAL(10, 6) AS longitude
FROM (${match_cleanup})
WHERE venue IS NOT NULL AND city IS NOT NULL
