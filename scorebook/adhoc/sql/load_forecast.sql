SELECT coalesce(reason, 'loaded') AS outcome, count(*) AS documents FROM (${checked_documents}) GROUP BY outcome
