-- Every game report, whatever its scores, once for the winner and once for the loser.
SELECT game_seq, league, season, day_num, w_team_id AS team_id, l_team_id AS opp_id, true AS won FROM regular_games
UNION ALL
SELECT game_seq, league, season, day_num, l_team_id, w_team_id, false FROM regular_games
