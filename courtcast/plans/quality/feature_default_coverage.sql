-- uses: team_season_stats, seed_numbers, elo_ratings, conference_members, late_form, ranking_consensus
SELECT league, season, count(*) AS teams, count(*) - count(seed) AS no_seed, count(*) - count(elo) AS no_rating,
       count(*) - count(c.team_id) AS no_conference, count(*) - count(late_wins) AS no_late_game,
       count(*) - count(rank_count) AS no_ranking, count(*) FILTER (wins = 0) AS no_wins,
       count(*) FILTER (losses = 0) AS no_losses
FROM team_season_stats
LEFT JOIN seed_numbers USING (league, season, team_id)
LEFT JOIN elo_ratings USING (league, season, team_id)
LEFT JOIN conference_members c USING (league, season, team_id)
LEFT JOIN late_form USING (league, season, team_id)
LEFT JOIN ranking_consensus USING (league, season, team_id)
GROUP BY league, season
