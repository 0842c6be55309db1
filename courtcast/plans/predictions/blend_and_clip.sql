-- uses: last_predictions, model_pairs
SELECT primary_run_id, secondary_run_id, p.matchup_id,
       CASE WHEN isfinite(p.pred) AND isfinite(s.pred)
            THEN least(greatest(0.65 * p.pred + 0.35 * s.pred, 0.025), 0.975) END AS pred
FROM model_pairs
JOIN last_predictions p ON p.run_id = primary_run_id
JOIN last_predictions s ON s.run_id = secondary_run_id AND s.matchup_id = p.matchup_id
