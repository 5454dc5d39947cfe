WITH joined AS (
    SELECT *,
           if(info.officials.match_referees IS NULL, NULL,
               coalesce(array_to_string(info.officials.match_referees, ','), '')) AS referees,
           if(info.officials.tv_umpires IS NULL, NULL,
               coalesce(array_to_string(info.officials.tv_umpires, ','), '')) AS tv_umpires
    FROM (${numbered_documents})
)
SELECT match_number, info.event.name AS event_name, info.match_type, info.event.match_number AS season_match_number,
       info.season, info.team_type, info.overs, info.city,
       translate(info.venue, '"[]', '') AS venue,
       translate(referees, '"[]', '') AS match_refree,
       translate(tv_umpires, '"[]', '') AS tv_umpire,
       translate(info.officials.umpires[1], '"[]', '') AS umpire1,
       translate(info.officials.umpires[2], '"[]', '') AS umpire2,
       match_date, info.gender, info.teams[1] AS first_team, info.teams[2] AS second_team,
       if(info.outcome.winner IS NULL,
          coalesce(MAP {'tie': 'Tie', 'no result': 'No Result'}[info.outcome.result], info.outcome.result),
          'Result Declared') AS matach_result,
       coalesce(info.outcome.winner, 'NA') AS winner,
       info.toss.winner AS toss_winner,
       array_to_string([upper(word[:1]) || lower(word[2:]) FOR word IN string_split(info.toss.decision, ' ')],
           ' ') AS toss_decision,
       COLUMNS('^stg_')
FROM joined
