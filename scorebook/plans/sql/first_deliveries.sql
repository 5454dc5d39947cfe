-- The deliveries without the rows that repeat an earlier one.
SELECT DISTINCT ON (match_id, innings_no, over_no, ball_no, extra_no, wicket_no) * FROM match_deliveries
ORDER BY delivery_id
