-- uses: team_features
WITH cells AS (
    UNPIVOT (SELECT *, season = max(season) OVER (PARTITION BY league) AS newest FROM team_features)
    ON avg_score, avg_diff, fgm, fgm3, fta, turnovers, avg_score_allowed, win_rate, seed, avg_oe, avg_de,
       net_rating, avg_ts_combined, avg_reb_rate_combined, elo, conf_avg_elo, late_win_rate,
       ordinal_rank_mean, ordinal_rank_min, ordinal_rank_std
    INTO NAME feature_name VALUE x
)
SELECT league, feature_name, count(*) FILTER (newest) AS current_rows, count(*) FILTER (NOT newest) AS history_rows,
       avg(x) FILTER (newest) AS current_mean, avg(x) FILTER (NOT newest) AS history_mean,
       stddev_samp(x) FILTER (NOT newest) AS history_std,
       CASE WHEN history_std > 1e-9 THEN (current_mean - history_mean) / history_std END AS drift
FROM cells GROUP BY league, feature_name
