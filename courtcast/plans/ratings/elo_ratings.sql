-- A team's rating after its latest game, carried over once for each season that its league has begun since.
-- uses: elo_game_log, scored_sides
WITH seasons AS (
    SELECT league, season, row_number() OVER (PARTITION BY league ORDER BY season) AS season_no
    FROM (SELECT DISTINCT league, season FROM scored_sides)
), closing AS (
    SELECT s.league, s.team_id, season_no,
           last(if(won = 1, w_elo_before + points_moved, l_elo_before - points_moved)
                ORDER BY s.day_num, game_seq) AS rating
    FROM scored_sides s JOIN seasons USING (league, season) JOIN elo_game_log USING (game_seq)
    GROUP BY ALL
)
SELECT s.league, s.season, c.team_id,
       arg_max(1500 + pow(0.75, s.season_no - c.season_no) * (c.rating - 1500), c.season_no) AS elo
FROM seasons s JOIN closing c ON c.league = s.league AND c.season_no <= s.season_no
GROUP BY ALL
