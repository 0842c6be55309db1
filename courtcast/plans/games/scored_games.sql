-- The reports with both scores and two different teams.
SELECT * FROM regular_games WHERE w_score IS NOT NULL AND l_score IS NOT NULL AND w_team_id <> l_team_id
