-- Every matchup id of a run or of its listed baseline, with the values of both.
-- uses: last_predictions
WITH checked AS (
    SELECT run_id, baseline_run_id FROM prediction_runs WHERE baseline_run_id IN (SELECT run_id FROM prediction_runs)
), ours AS (
    SELECT run_id, matchup_id, pred, true AS in_run FROM checked JOIN last_predictions USING (run_id)
), theirs AS (
    SELECT c.run_id, matchup_id, pred AS baseline_pred, true AS in_baseline
    FROM checked c JOIN last_predictions p ON p.run_id = c.baseline_run_id
)
SELECT * FROM ours FULL JOIN theirs USING (run_id, matchup_id)
