SELECT match_id, season, play_offs, match_date, first_team AS team_a, second_team AS team_b, venue AS venue_name, city,
       total_score_by_team_a, total_score_by_team_b, coalesce(delivery_rows, 0) AS delivery_rows
FROM (${match_fact})
JOIN (${prepared_matches}) ON match_number = match_id
LEFT JOIN (SELECT match_id, count(*) AS delivery_rows FROM (${delivery_fact}) GROUP BY match_id) USING (match_id)
