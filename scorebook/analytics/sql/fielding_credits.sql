SELECT season, fielder, count(*) FILTER (kind = 'caught') AS catches, count(*) FILTER (kind = 'stumped') AS stumpings,
       count(*) FILTER (kind = 'run out') AS run_outs, count(*) - catches - stumpings - run_outs AS other_credits,
       count(*) FILTER (named > 1) AS shared_credits
FROM (
    SELECT season, player_out_kind AS kind, list_unique(player_out_fielders) AS named,
           unnest(list_distinct(player_out_fielders)) AS fielder
    FROM (${marked_deliveries})
    WHERE is_wicket
)
GROUP BY season, fielder
