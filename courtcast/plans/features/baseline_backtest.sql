-- uses: training_pairs
WITH picks AS (
    SELECT g.league, g.season, unnest(['elo', 'win_rate', 'net_rating', 'seed', 'ordinal_rank_mean']) AS feature_name,
           unnest([elo, win_rate, net_rating, -seed, -ordinal_rank_mean]) AS edge
    FROM training_pairs JOIN tourney_games g USING (game_seq)
)
SELECT league, season, feature_name, count(*) FILTER (edge > 1e-9) AS right_picks,
       count(*) FILTER (edge < -1e-9) AS wrong_picks, count(*) FILTER (abs(edge) <= 1e-9) AS undecided,
       right_picks / nullif(right_picks + wrong_picks, 0) AS accuracy
FROM picks GROUP BY league, season, feature_name
