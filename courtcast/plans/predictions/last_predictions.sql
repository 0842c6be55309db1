-- Each run's last value for every matchup id, with NaN read as null.
SELECT run_id, matchup_id, if(isnan(pred), NULL, pred) AS pred
FROM stored_predictions WHERE matchup_id IS NOT NULL
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY run_id, matchup_id)
