-- uses: known_teams, matchup_id_parse
SELECT r.row_seq, r.matchup_id,
       coalesce(a.avg_score - b.avg_score, 0) AS avg_score,
       coalesce(a.avg_diff - b.avg_diff, 0) AS avg_diff,
       coalesce(a.fgm - b.fgm, 0) AS fgm,
       coalesce(a.fgm3 - b.fgm3, 0) AS fgm3,
       coalesce(a.fta - b.fta, 0) AS fta,
       coalesce(a.turnovers - b.turnovers, 0) AS turnovers,
       coalesce(a.avg_score_allowed - b.avg_score_allowed, 0) AS avg_score_allowed,
       coalesce(a.win_rate - b.win_rate, 0) AS win_rate,
       coalesce(a.seed - b.seed, 0) AS seed,
       coalesce(a.avg_oe - b.avg_oe, 0) AS avg_oe,
       coalesce(a.avg_de - b.avg_de, 0) AS avg_de,
       coalesce(a.net_rating - b.net_rating, 0) AS net_rating,
       coalesce(a.avg_ts_combined - b.avg_ts_combined, 0) AS avg_ts_combined,
       coalesce(a.avg_reb_rate_combined - b.avg_reb_rate_combined, 0) AS avg_reb_rate_combined,
       coalesce(a.elo - b.elo, 0) AS elo,
       coalesce(a.conf_avg_elo - b.conf_avg_elo, 0) AS conf_avg_elo,
       coalesce(a.late_win_rate - b.late_win_rate, 0) AS late_win_rate,
       coalesce(a.ordinal_rank_mean - b.ordinal_rank_mean, 0) AS ordinal_rank_mean,
       coalesce(a.ordinal_rank_min - b.ordinal_rank_min, 0) AS ordinal_rank_min,
       coalesce(a.ordinal_rank_std - b.ordinal_rank_std, 0) AS ordinal_rank_std,
       coalesce(a.elo / if(b.elo < 1, 1, b.elo), 0) AS elo_ratio,
       coalesce(a.seed * b.seed, 0) AS seed_product
FROM matchup_id_parse r
LEFT JOIN known_teams a ON a.season = r.season AND a.team_id = r.team1_id
LEFT JOIN known_teams b ON b.season = r.season AND b.team_id = r.team2_id
WHERE r.is_valid
