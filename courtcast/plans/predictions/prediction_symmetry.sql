-- uses: usable_predictions
WITH stated AS (
    SELECT run_id, season, team1_id, team2_id, arg_max(pred, row_seq) AS pred FROM usable_predictions GROUP BY ALL
)
SELECT a.run_id, a.season, a.team1_id AS low_team_id, a.team2_id AS high_team_id, a.pred AS pred_low_first,
       b.pred AS pred_high_first, a.pred + b.pred AS pred_sum, (a.pred + (1 - b.pred)) / 2 AS symmetric_pred
FROM stated a
JOIN stated b ON b.run_id = a.run_id AND b.season = a.season AND b.team1_id = a.team2_id AND b.team2_id = a.team1_id
WHERE a.team1_id < a.team2_id
