WITH ids AS (${match_ids}), seen_by_side AS (
    SELECT match_deliveries.*, unnest([1, 2]) AS side, team_name = unnest([first_team, second_team]) AS own
    FROM ids JOIN match_deliveries USING (match_id)
), measures AS (
    SELECT match_id, side,
           max(if(own, over_no, 0)) AS overs_played,
           count(*) FILTER (own) AS bowls_played,
           sum(if(own, extras, 0))::BIGINT AS extra_bowls_played,
           sum(if(own, extra_runs, 0))::BIGINT AS extra_runs_scored,
           count(*) FILTER (own AND runs IN (4, 5)) AS fours,
           count(*) FILTER (own AND runs > 5) AS sixes,
           sum(if(own, runs, 0))::BIGINT + extra_runs_scored AS total_score,
           count(player_out) FILTER (own) AS wicket_lost
    FROM seen_by_side
    GROUP BY match_id, side
)
${match_sides}
