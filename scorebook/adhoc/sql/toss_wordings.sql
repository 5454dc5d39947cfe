SELECT written, documents,
       array_to_string([upper(word[:1]) || lower(word[2:]) FOR word IN string_split(written, ' ')], ' ') AS capitalised
FROM (SELECT info.toss.decision AS written, count(*) AS documents FROM match_raw GROUP BY ALL)
