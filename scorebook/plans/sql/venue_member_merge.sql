WITH members AS (
    WITH venue_rules AS (FROM main.venue_rules WHERE false) FROM (${venue_dim})
), facts AS (
    WITH venue_rules AS (FROM main.venue_rules WHERE false) FROM (${match_fact})
), cleaned AS (
    WITH match_headers AS (SELECT venue_id AS match_number, venue_name AS venue, city, '' AS tv_umpire FROM members)
    FROM (${match_cleanup})
), merged AS (
    SELECT members.venue_id AS old_venue_id, venue_name AS old_venue_name, members.city AS old_city,
           min(members.venue_id) OVER (PARTITION BY venue, cleaned.city) AS venue_id, venue AS venue_name, cleaned.city,
           (SELECT count(*) FROM facts WHERE facts.venue_id = members.venue_id) AS matches_before
    FROM members JOIN cleaned ON match_number = members.venue_id
)
SELECT *, if(venue_id = old_venue_id, sum(matches_before) OVER (PARTITION BY venue_id), 0)::BIGINT AS matches_after
FROM merged
