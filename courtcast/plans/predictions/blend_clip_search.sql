-- uses: model_pairs, prediction_game_scores
WITH winners AS (
    SELECT run_id, game_seq, if(outcome = 1, pred, 1 - pred) AS chance FROM prediction_game_scores
), weighted AS (
    SELECT primary_run_id, secondary_run_id, p.chance AS p1, s.chance AS p2, unnest(range(0, 101, 5))::INT AS weight_pct
    FROM model_pairs
    JOIN winners p ON p.run_id = primary_run_id
    JOIN winners s ON s.run_id = secondary_run_id AND s.game_seq = p.game_seq
), trials AS (
    SELECT *, weight_pct / 100 * p1 + (1 - weight_pct / 100) * p2 AS mixed, unnest([0, 10, 25, 50]) AS clip_permille
    FROM weighted
)
SELECT primary_run_id, secondary_run_id, weight_pct, clip_permille, count(*) AS games,
       avg(pow(1 - least(greatest(mixed, clip_permille / 1000), 1 - clip_permille / 1000), 2)) AS brier,
       row_number() OVER (
           PARTITION BY primary_run_id, secondary_run_id ORDER BY round(brier, 9), weight_pct, clip_permille
       ) = 1 AS is_best
FROM trials GROUP BY primary_run_id, secondary_run_id, weight_pct, clip_permille
