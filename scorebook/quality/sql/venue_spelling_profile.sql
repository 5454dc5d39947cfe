SELECT *, raw_venue IS DISTINCT FROM venue OR raw_city IS DISTINCT FROM city AS changed,
       count(*) OVER (PARTITION BY venue, city) AS spellings
FROM (
    SELECT written.venue AS raw_venue, written.city AS raw_city, count(*) AS matches, cleaned.venue, cleaned.city
    FROM match_headers AS written JOIN (${match_cleanup}) AS cleaned USING (match_number)
    GROUP BY ALL
)
