-- uses: prediction_game_scores
SELECT run_id, season, count(*) AS games, count(*) / any_value(played) AS coverage, avg(squared_error) AS brier,
       avg(log_loss) AS log_loss,
       avg(CASE WHEN pred = 0.5 THEN 0.5e0 WHEN (pred > 0.5) = (outcome = 1) THEN 1 ELSE 0 END) AS accuracy,
       rank() OVER (PARTITION BY season ORDER BY round(brier, 6)) AS place
FROM prediction_game_scores JOIN (SELECT season, count(*) AS played FROM tourney_games GROUP BY season) USING (season)
GROUP BY run_id, season
