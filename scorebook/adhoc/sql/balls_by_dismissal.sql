SELECT over_no, wicket.kind, count(*) AS balls
FROM (SELECT over_no, unnest(if(len(ball.wickets) > 0, ball.wickets, [NULL])) AS wicket FROM (${document_balls}))
GROUP BY ALL
