WITH ids AS (${match_ids}), seen_by_side AS (
    SELECT kept.*, extra_no = 1 AND wicket_no = 1 AS is_ball,
           unnest([1, 2]) AS side, team_name = unnest([first_team, second_team]) AS own
    FROM ids JOIN (${first_deliveries}) AS kept USING (match_id)
), measures AS (
    SELECT match_id, side,
           count(DISTINCT (innings_no, over_no)) FILTER (own AND is_ball) AS overs_played,
           count(*) FILTER (own AND is_ball) AS bowls_played,
           count(*) FILTER (own AND is_ball AND extras > 0) AS extra_bowls_played,
           coalesce(sum(extra_runs) FILTER (own AND wicket_no = 1), 0)::BIGINT AS extra_runs_scored,
           count(*) FILTER (own AND is_ball AND runs IN (4, 5)) AS fours,
           count(*) FILTER (own AND is_ball AND runs > 5) AS sixes,
           coalesce(sum(runs) FILTER (own AND is_ball), 0)::BIGINT + extra_runs_scored AS total_score,
           count(player_out) FILTER (own AND extra_no = 1) AS wicket_lost
    FROM seen_by_side
    GROUP BY match_id, side
)
${match_sides}
