SELECT *, rank() OVER (PARTITION BY match_id ORDER BY total_runs DESC NULLS LAST) AS place
FROM (
    SELECT match_id, team_name, (sum(runs) + sum(extra_runs))::BIGINT AS total_runs,
           (coalesce(sum(runs) FILTER (is_ball), 0)
               + coalesce(sum(extra_runs) FILTER (wicket_no = 1), 0))::BIGINT AS corrected_runs
    FROM (${marked_deliveries})
    GROUP BY match_id, team_name
)
