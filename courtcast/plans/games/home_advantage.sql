-- uses: scored_games
SELECT league, season, count(*) FILTER (w_loc = 'H') AS home_wins, count(*) FILTER (w_loc = 'A') AS away_wins,
       home_wins / (home_wins + away_wins) AS home_win_rate,
       avg(if(w_loc = 'H', w_score - l_score, l_score - w_score)) AS avg_home_margin,
       400 * log10(nullif(home_wins, 0) / nullif(away_wins, 0)) AS implied_elo_points
FROM scored_games WHERE w_loc IN ('H', 'A') GROUP BY league, season
