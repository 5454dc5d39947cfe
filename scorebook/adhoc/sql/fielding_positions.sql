SELECT stg_file_name, stg_file_row_number, stg_modified_ts, innings_no, over_pos, ball_no, wicket_no,
       generate_subscripts(wicket.fielders, 1) AS fielder_no, unnest(wicket.fielders).name AS name
FROM (SELECT *, unnest(ball.wickets) AS wicket, generate_subscripts(ball.wickets, 1) AS wicket_no
    FROM (${document_balls}))
