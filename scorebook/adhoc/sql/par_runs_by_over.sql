SELECT over_no, round(6 * sum(runs + extras) / count(*))::BIGINT AS par_runs FROM (${marked_deliveries}) WHERE is_ball
GROUP BY over_no
