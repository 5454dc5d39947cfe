SELECT DISTINCT dense_rank() OVER (ORDER BY play_offs) AS play_off_id, play_offs FROM (${playoff_labels})
