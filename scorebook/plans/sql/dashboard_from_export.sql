WITH sides AS (
    SELECT match_id, season, city, match_date, play_offs, winner, toss_winner,
           unnest([first_team, second_team]) AS team_name, unnest([team_a_id, team_b_id]) AS team_id,
           unnest([total_score_by_team_a, total_score_by_team_b]) AS scored,
           unnest([total_score_by_team_b, total_score_by_team_a]) AS conceded
    FROM (${match_fact}) JOIN (${prepared_matches}) ON match_number = match_id
), batted AS (
    SELECT season, sides.team_name, count(DISTINCT player_name) AS batters
    FROM sides JOIN (${delivery_fact}) USING (match_id, team_id) JOIN (${player_dim}) ON player_id = batter_id
    GROUP BY ALL
)
SELECT season, team_name, count(*) AS matches,
       count(*) FILTER (winner = team_name) AS wins,
       count(*) FILTER (toss_winner = team_name) AS tosses_won,
       count(*) FILTER (isodow(match_date) > 5) AS weekend_matches,
       count(*) FILTER (play_offs <> 'NA') AS playoff_matches,
       count(DISTINCT city) AS cities,
       coalesce(sum(scored), 0)::BIGINT AS runs_for,
       coalesce(sum(conceded), 0)::BIGINT AS runs_against,
       coalesce(max(batters), 0) AS batters
FROM sides LEFT JOIN batted USING (season, team_name)
GROUP BY season, team_name
