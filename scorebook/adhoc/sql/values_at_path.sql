SELECT document ->> '$.info.toss.decision' AS value, count(*) AS documents FROM (${checked_documents})
WHERE reason IS NULL GROUP BY ALL
