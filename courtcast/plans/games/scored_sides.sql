-- Every scored game from each team's side.
-- uses: scored_games
SELECT game_seq, league, season, day_num, w_team_id AS team_id, l_team_id AS opp_id, 1 AS won,
       w_score - l_score AS margin
FROM scored_games
UNION ALL
SELECT game_seq, league, season, day_num, l_team_id, w_team_id, 0, l_score - w_score FROM scored_games
