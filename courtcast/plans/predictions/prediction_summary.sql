SELECT run_id, count(row_seq) AS row_count, count(row_seq) - count(*) FILTER (isfinite(pred)) AS missing_count,
       avg(pred) FILTER (isfinite(pred)) AS mean_pred, stddev_samp(pred) FILTER (isfinite(pred)) AS std_pred
FROM (SELECT run_id FROM prediction_runs UNION SELECT run_id FROM stored_predictions)
LEFT JOIN stored_predictions USING (run_id)
GROUP BY run_id
