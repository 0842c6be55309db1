WITH lines AS (
    SELECT run_id, matchup_id, if(isfinite(pred), pred, NULL) AS pred,
           row_number() OVER (PARTITION BY run_id ORDER BY row_seq) AS line_no
    FROM stored_predictions
), aligned AS (
    SELECT r.run_id, min(a.line_no) FILTER (a.matchup_id IS DISTINCT FROM b.matchup_id) AS mismatch,
           count(*) - count(a.pred - b.pred) AS missing, max(abs(a.pred - b.pred)) AS largest,
           avg(abs(a.pred - b.pred)) AS mean, bool_and(coalesce(a.pred = b.pred, false)) AS same
    FROM prediction_runs r
    JOIN lines a ON a.run_id = r.run_id
    JOIN lines b ON b.run_id = r.baseline_run_id AND b.line_no = a.line_no
    GROUP BY r.run_id
), counted AS (
    SELECT r.*, b.column_names AS baseline_columns,
           (SELECT count(*) FROM lines WHERE lines.run_id = r.run_id) AS row_count,
           (SELECT count(*) FROM lines WHERE lines.run_id = r.baseline_run_id) AS baseline_row_count
    FROM prediction_runs r LEFT JOIN prediction_runs b ON b.run_id = r.baseline_run_id
    WHERE r.baseline_run_id IS NOT NULL
)
SELECT run_id, baseline_run_id, row_count, baseline_row_count,
       CASE WHEN baseline_columns IS NULL THEN 'no_baseline'
            WHEN column_names IS DISTINCT FROM baseline_columns THEN 'column_mismatch'
            WHEN row_count <> baseline_row_count THEN 'row_count_mismatch'
            WHEN mismatch IS NOT NULL THEN 'id_mismatch'
            ELSE 'compared' END AS status,
       CASE WHEN status = 'id_mismatch' THEN mismatch END AS first_mismatch,
       CASE WHEN status = 'compared' THEN coalesce(missing, 0) END AS missing_count,
       CASE WHEN status = 'compared' THEN largest END AS max_abs_diff,
       CASE WHEN status = 'compared' THEN mean END AS mean_abs_diff,
       CASE WHEN status = 'compared' THEN coalesce(same, true) END AS exact_match
FROM counted LEFT JOIN aligned USING (run_id)
