-- Every twenty-over first innings that went past ten overs, as it stood then and as it ended.
SELECT match_id, coalesce(sum(total) FILTER (is_ball AND over_no < 10), 0)::BIGINT AS runs_at_ten,
       count(*) FILTER (is_wicket AND over_no < 10) AS wickets_at_ten,
       coalesce(sum(total) FILTER (is_ball), 0)::BIGINT AS final_score, match_date < '2020-01-01' AS is_training
FROM (${marked_deliveries}) JOIN match_headers ON match_number = match_id
WHERE innings_no = 1 AND match_type = 'T20' AND match_date IS NOT NULL
GROUP BY match_id, match_date
HAVING max(over_no) >= 10
