-- uses: game_metrics
WITH measured AS (
    SELECT * FROM regular_games JOIN game_metrics USING (game_seq, league, season, w_team_id, l_team_id)
), in_wins AS (
    SELECT league, season, w_team_id AS team_id, avg(w_score) AS avg_score, avg(point_diff) AS avg_diff,
           avg(w_fgm) AS fgm, avg(w_fgm3) AS fgm3, avg(w_fta) AS fta, avg(w_to) AS turnovers,
           count(w_score) AS wins, avg(w_oe) AS avg_oe, avg(w_ts) AS avg_ts, avg(w_reb_rate) AS avg_reb_rate,
           avg(l_oe) AS avg_de
    FROM measured GROUP BY ALL
), in_losses AS (
    SELECT league, season, l_team_id AS team_id, avg(l_score) AS avg_score_allowed, avg(l_fgm) AS fgm_allowed,
           avg(l_fgm3) AS fgm3_allowed, avg(l_fta) AS fta_allowed, avg(l_to) AS to_forced,
           count(l_score) AS losses, avg(l_ts) AS avg_ts_loss, avg(l_reb_rate) AS avg_reb_rate_loss
    FROM measured GROUP BY ALL
), filled AS (
    SELECT league, season, team_id, coalesce(COLUMNS(* EXCLUDE (league, season, team_id)), 0)
    FROM (SELECT * FROM in_wins FULL JOIN in_losses USING (league, season, team_id))
)
SELECT *,
       wins + losses AS games,
       wins / greatest(games, 1) AS win_rate,
       avg_oe - avg_de AS net_rating,
       (avg_ts * wins + avg_ts_loss * losses) / greatest(games, 1) AS avg_ts_combined,
       (avg_reb_rate * wins + avg_reb_rate_loss * losses) / greatest(games, 1) AS avg_reb_rate_combined
FROM filled
