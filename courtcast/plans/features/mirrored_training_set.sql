-- uses: training_pairs
WITH winners AS (
    SELECT game_seq, label, * EXCLUDE (game_seq, label, team1_id, team2_id) FROM training_pairs
)
SELECT * FROM winners
UNION ALL
SELECT game_seq, 0, season, 0 - COLUMNS(* EXCLUDE (game_seq, label, season, elo_ratio, seed_product)),
       1 / greatest(elo_ratio, 0.01), seed_product
FROM winners
