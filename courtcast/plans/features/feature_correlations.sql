-- Holds whenever there is a tournament game.
-- uses: mirrored_training_set
WITH cells AS (
    UNPIVOT (SELECT label AS side, * EXCLUDE (season) REPLACE (label::DOUBLE AS label) FROM mirrored_training_set)
    ON COLUMNS(* EXCLUDE (game_seq, side)) INTO NAME feature VALUE raw
), cleaned AS (
    SELECT *, if(abs(raw) <= 1e-9, 0, raw) AS x FROM cells
)
SELECT a.feature AS column_a, b.feature AS column_b, count(*) AS row_count,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cleaned a JOIN cleaned b USING (game_seq, side) WHERE a.feature < b.feature GROUP BY ALL
