SELECT country, sum(capacity)::BIGINT AS seats FROM (${newest_sheets}) GROUP BY country
