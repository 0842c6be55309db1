-- Each primary run with each secondary run of the same baseline.
SELECT p.run_id AS primary_run_id, s.run_id AS secondary_run_id
FROM prediction_runs p JOIN prediction_runs s USING (baseline_run_id)
WHERE p.run_kind = 'primary' AND s.run_kind = 'secondary'
