-- uses: usable_predictions
SELECT run_id, game_seq, league, g.season, pred, (team1_id = w_team_id)::INT AS outcome,
       pow(pred - outcome, 2) AS squared_error, -ln(greatest(if(outcome = 1, pred, 1 - pred), 1e-15)) AS log_loss
FROM usable_predictions p
JOIN tourney_games g ON g.season = p.season AND list_sort([w_team_id, l_team_id]) = list_sort([team1_id, team2_id])
QUALIFY row_seq = max(row_seq) OVER (PARTITION BY run_id, game_seq)
