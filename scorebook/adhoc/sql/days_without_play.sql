SELECT full_dt FROM (${date_dim}) EXCEPT SELECT match_date FROM match_headers
