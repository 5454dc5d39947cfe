-- The matches that find a member in every dimension, with those members' ids.
WITH teams AS (${team_dim}), umpires AS (${umpires_dim}), found AS (
    SELECT match_number AS match_id,
           (SELECT season_id FROM (${season_dim}) WHERE season = played.season) AS season_id,
           season_match_number AS season_match,
           (SELECT play_off_id FROM (${play_off_dim}) WHERE play_offs = played.play_offs) AS play_off_id,
           match_date - min(match_date) OVER () + 1 AS date_id,
           (SELECT referee_id FROM (${referee_dim}) WHERE refere = played.match_refree) AS referee_id,
           (SELECT tv_umpire_id FROM (${tv_umpire_dim}) WHERE tv_umpire = played.tv_umpire) AS tv_umpire_id,
           (SELECT umpire_id FROM umpires WHERE umpire = umpire1) AS umpire_id1,
           (SELECT umpire_id FROM umpires WHERE umpire = umpire2) AS umpire_id2,
           (SELECT team_id FROM teams WHERE team_name = first_team) AS team_a_id,
           (SELECT team_id FROM teams WHERE team_name = second_team) AS team_b_id,
           (SELECT venue_id FROM (${venue_dim}) WHERE venue_name = played.venue AND city = played.city) AS venue_id,
           (SELECT match_type_id FROM (${match_type_dim}) WHERE match_type = played.match_type) AS match_type_id,
           20::BIGINT AS total_overs, 6::BIGINT AS balls_per_over,
           (SELECT team_id FROM teams WHERE team_name = toss_winner) AS toss_winner_team_id,
           toss_decision, matach_result AS match_result,
           (SELECT team_id FROM teams WHERE team_name = winner) AS winner_team_id,
           first_team, second_team
    FROM (${prepared_matches}) AS played
)
SELECT * FROM found WHERE COLUMNS('_id|match_result') IS NOT NULL
