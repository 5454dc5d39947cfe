-- The deliveries with the flags that say what each row stands for.
SELECT *, extra_no = 1 AND wicket_no = 1 AS is_ball, extra_no = 1 AND player_out IS NOT NULL AS is_wicket,
       wicket_no = 1 AND extra_type IN ('wides', 'noballs') AS is_fault,
       extra_no = 1 AND player_out_kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped',
           'hit wicket') AS is_bowlers
FROM match_deliveries
