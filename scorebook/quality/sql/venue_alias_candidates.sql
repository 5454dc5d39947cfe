WITH venues AS (
    SELECT city, venue, lower(regexp_replace(venue, '[^A-Za-z0-9]', '', 'g')) AS skeleton, count(*) AS matches
    FROM (${match_cleanup})
    GROUP BY city, venue
)
SELECT city, a.venue AS venue_a, b.venue AS venue_b, levenshtein(a.skeleton, b.skeleton) AS distance,
       a.matches AS matches_a, b.matches AS matches_b
FROM venues AS a JOIN venues AS b USING (city)
WHERE a.venue < b.venue AND a.skeleton <> '' AND b.skeleton <> '' AND distance <= 2
