-- uses: prediction_game_scores
SELECT run_id, least(floor(10 * pred), 9)::INT AS bin, count(*) AS games, avg(pred) AS mean_pred,
       avg(outcome) AS observed_rate, avg(squared_error) AS brier
FROM prediction_game_scores GROUP BY ALL
