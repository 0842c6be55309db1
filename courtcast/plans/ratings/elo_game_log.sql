-- One recursion step per game and league. A league's ratings are a list, indexed by the team's slot.
-- uses: scored_games, scored_sides
WITH RECURSIVE slots AS MATERIALIZED (
    SELECT league, team_id, row_number() OVER (PARTITION BY league ORDER BY team_id) AS slot
    FROM (SELECT DISTINCT league, team_id FROM scored_sides)
), schedule AS MATERIALIZED (
    SELECT g.game_seq, g.league, w.slot AS w_slot, l.slot AS l_slot, row_number() OVER play AS turn,
           coalesce(g.season <> lag(g.season) OVER play, false) AS opens_season,
           CASE g.w_loc WHEN 'H' THEN 100 WHEN 'A' THEN -100 ELSE 0 END AS home_offset,
           20 * ln(1 + abs(g.w_score - g.l_score)) / 2 AS weight
    FROM scored_games g
    JOIN slots w ON w.league = g.league AND w.team_id = g.w_team_id
    JOIN slots l ON l.league = g.league AND l.team_id = g.l_team_id
    WINDOW play AS (PARTITION BY g.league ORDER BY g.season, g.day_num, g.game_seq)
), played (league, turn, game_seq, w_elo_before, l_elo_before, expected, margin_weight, points_moved, ratings) AS (
    SELECT league, 0::BIGINT, NULL::BIGINT, 0e0, 0e0, 0e0, 0e0, 0e0, list(1500e0) FROM slots GROUP BY league
    UNION ALL
    SELECT league, turn, game_seq, winner, loser, chance, weight, moved,
           list_transform(start, lambda r, i: r + CASE i WHEN w_slot THEN moved WHEN l_slot THEN -moved ELSE 0 END)
    FROM (
        SELECT *, start[w_slot] AS winner, start[l_slot] AS loser,
               1 / (1 + pow(10, (loser - winner - home_offset) / 400)) AS chance, weight * (1 - chance) AS moved
        FROM (
            SELECT s.*, list_transform(p.ratings, lambda r: if(s.opens_season, 1500 + 0.75 * (r - 1500), r)) AS start
            FROM played p JOIN schedule s ON s.league = p.league AND s.turn = p.turn + 1
        )
    )
)
SELECT game_seq, g.league, season, day_num, w_team_id, l_team_id, w_elo_before, l_elo_before, expected,
       margin_weight, points_moved
FROM played JOIN scored_games g USING (game_seq)
