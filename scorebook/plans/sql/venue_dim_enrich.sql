SELECT venue_id, venue_name, city, sheets.* EXCLUDE (sheet_id, venue_name, city, bad_values), sheet_id
FROM (${venue_dim}) LEFT JOIN (${newest_sheets}) AS sheets USING (venue_name, city)
