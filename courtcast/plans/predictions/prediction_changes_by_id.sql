-- uses: baseline_alignment
SELECT run_id, matchup_id,
       CASE WHEN in_baseline IS NULL THEN 'added' WHEN in_run IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       pred, baseline_pred, abs(pred - baseline_pred) AS abs_diff
FROM baseline_alignment WHERE in_run IS NULL OR in_baseline IS NULL OR pred IS DISTINCT FROM baseline_pred
