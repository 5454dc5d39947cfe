WITH aliased AS (
    SELECT match_number, coalesce(tv_umpire, 'NA') AS tv_umpire,
           trim(coalesce((SELECT arg_min(new_value, rule_id) FROM venue_rules AS rule
                          WHERE rule_kind = 'venue_alias' AND rule.venue = string_split(played.venue, ',')[1]),
                         string_split(venue, ',')[1]), ' ') AS venue,
           trim(coalesce((SELECT arg_min(new_value, rule_id) FROM venue_rules AS rule
                          WHERE rule_kind = 'city_alias' AND rule.city = played.city), city), ' ') AS city
    FROM match_headers AS played
)
SELECT match_number, venue,
       coalesce((SELECT arg_min(new_value, rule_id) FROM venue_rules AS rule
                 WHERE rule_kind = 'city_of_venue' AND rule.venue = aliased.venue),
                (SELECT arg_min(new_value, rule_id) FROM venue_rules AS rule
                 WHERE rule_kind = 'city_at_venue' AND rule.venue = aliased.venue AND rule.city = aliased.city),
                city) AS city,
       tv_umpire
FROM aliased
