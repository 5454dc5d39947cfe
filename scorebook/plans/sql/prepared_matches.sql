-- The match headers with playoff labels and with cleaned venue, city and TV umpire.
SELECT headers.* EXCLUDE (venue, city, tv_umpire), cleaned.* EXCLUDE (match_number), labels.play_offs
FROM match_headers AS headers
JOIN (${match_cleanup}) AS cleaned USING (match_number)
JOIN (${playoff_labels}) AS labels USING (match_number)
