WITH totals AS (
    SELECT batter, count(*) AS innings, sum(runs)::BIGINT AS runs, sum(fours)::BIGINT AS fours,
           sum(sixes)::BIGINT AS sixes,
           max(runs) AS highest, count(*) FILTER (runs >= 50) AS fifties,
           sum(balls)::BIGINT - (SELECT count(*) FROM match_deliveries
                                 WHERE batter = scores.batter AND wicket_no = 1
                                     AND extra_type = 'wides') AS balls_faced,
           (SELECT count(*) FROM match_deliveries
            WHERE player_out = scores.batter AND extra_no = 1
                AND player_out_kind IS DISTINCT FROM 'retired hurt') AS dismissals
    FROM (${innings_scores}) AS scores
    GROUP BY batter
)
SELECT *, if(dismissals > 0, runs / dismissals, NULL) AS batting_average,
       if(balls_faced > 0, 100 * runs / balls_faced, NULL) AS strike_rate
FROM totals
