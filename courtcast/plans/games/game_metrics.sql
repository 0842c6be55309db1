-- greatest() would replace a null by its floor, so the floors are written as conditions.
SELECT game_seq, league, season, w_team_id, l_team_id,
       w_score - l_score AS point_diff,
       w_score + l_score AS total_points,
       w_poss, l_poss,
       100 * w_score / if(w_poss < 1, 1, w_poss) AS w_oe,
       100 * l_score / if(l_poss < 1, 1, l_poss) AS l_oe,
       w_score / if(w_shots < 1, 1, w_shots) AS w_ts,
       l_score / if(l_shots < 1, 1, l_shots) AS l_ts,
       (w_or + w_dr) / if(rebounds < 1, 1, rebounds) AS w_reb_rate,
       1 - w_reb_rate AS l_reb_rate
FROM (
    SELECT *,
           w_fga - w_or + w_to + 0.44e0 * w_fta AS w_poss,
           l_fga - l_or + l_to + 0.44e0 * l_fta AS l_poss,
           2 * (w_fga + 0.44e0 * w_fta) AS w_shots,
           2 * (l_fga + 0.44e0 * l_fta) AS l_shots,
           w_or + w_dr + l_or + l_dr AS rebounds
    FROM regular_games
)
