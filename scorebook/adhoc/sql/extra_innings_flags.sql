SELECT match_number, match_type, match_number IN (SELECT match_id FROM match_deliveries WHERE innings_no > 2) AS went_on
FROM match_headers
