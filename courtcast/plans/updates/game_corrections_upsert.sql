SELECT league, season, day_num, least(w_team_id, l_team_id) AS low_team_id,
       greatest(w_team_id, l_team_id) AS high_team_id, game_seq, min(game_seq) OVER game AS first_game_seq,
       w_team_id, w_score, l_score, w_loc
FROM regular_games
WINDOW game AS (PARTITION BY league, season, day_num, list_sort([w_team_id, l_team_id]))
QUALIFY game_seq = max(game_seq) OVER game
