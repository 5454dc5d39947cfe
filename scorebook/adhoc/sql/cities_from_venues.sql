SELECT match_number, venue,
       coalesce((SELECT arg_min(new_value, rule_id) FROM venue_rules
           WHERE rule_kind = 'city_of_venue' AND venue = played.venue), city) AS city
FROM match_headers AS played
