SELECT file_name, count(*) AS documents FROM (${checked_documents}) GROUP BY file_name HAVING documents > 1
