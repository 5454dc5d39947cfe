WITH rules AS (FROM venue_rules WHERE new_value IS NOT NULL), aliased AS (
    SELECT match_number, tv_umpire, venue, city, string_split(venue, ',')[1] AS short_venue,
           coalesce((SELECT arg_min(new_value, rule_id) FROM rules
                     WHERE rule_kind = 'venue_alias' AND rules.venue = string_split(played.venue, ',')[1]),
                    short_venue) AS known_venue,
           coalesce((SELECT arg_min(new_value, rule_id) FROM rules
                     WHERE rule_kind = 'city_alias' AND rules.city = played.city), city) AS known_city
    FROM match_headers AS played
), placed AS (
    SELECT *, coalesce((SELECT arg_min(new_value, rule_id) FROM rules
                        WHERE rule_kind = 'city_at_venue' AND rules.venue = trim(known_venue, ' ')
                          AND rules.city = trim(known_city, ' ')), trim(known_city, ' ')) AS local_city
    FROM aliased
), steps AS (
    SELECT match_number,
           unnest([1, 2, 3, 4, 5, 6, 6, 7, 8])::BIGINT AS step_no,
           unnest(['play_offs', 'tv_umpire', 'venue', 'venue', 'city', 'venue', 'city', 'city', 'city']) AS column_name,
           unnest([NULL, placed.tv_umpire, placed.venue, short_venue, placed.city, known_venue, known_city,
                   trim(known_city, ' '), local_city]) AS old_value,
           unnest([play_offs, done.tv_umpire, short_venue, known_venue, known_city, done.venue, trim(known_city, ' '),
                   local_city, done.city]) AS new_value,
           unnest([play_offs, done.tv_umpire, done.venue, done.venue, done.city, done.venue, done.city, done.city,
                   done.city]) AS final_value
    FROM placed JOIN (${prepared_matches}) AS done USING (match_number)
)
FROM steps WHERE old_value IS DISTINCT FROM new_value
