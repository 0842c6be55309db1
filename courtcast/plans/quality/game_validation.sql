WITH reports AS (
    SELECT *, [w_fgm, w_fga, w_fgm3, w_fta, w_or, w_dr, w_to,
               l_fgm, l_fga, l_fgm3, l_fta, l_or, l_dr, l_to] AS box,
           row_number() OVER (
               PARTITION BY league, season, day_num, list_sort([w_team_id, l_team_id]) ORDER BY game_seq
           ) AS report_no
    FROM regular_games
), checks AS (
    SELECT game_seq, unnest([
               CASE WHEN w_score IS NULL OR l_score IS NULL THEN 'missing_score' END,
               CASE WHEN list_count(box) < 14 THEN 'missing_box' END,
               CASE WHEN w_score <= l_score THEN 'winner_not_ahead' END,
               CASE WHEN w_team_id = l_team_id THEN 'same_team' END,
               CASE WHEN w_score < 0 OR l_score < 0 OR list_min(box) < 0 THEN 'negative_count' END,
               CASE WHEN w_fgm > w_fga OR w_fgm3 > w_fgm OR l_fgm > l_fga OR l_fgm3 > l_fgm
                    THEN 'impossible_shooting' END,
               CASE WHEN w_loc NOT IN ('H', 'A', 'N') THEN 'unknown_venue' END,
               CASE WHEN report_no > 1 THEN 'repeated_game' END
           ]) AS rule_name, league, season
    FROM reports
)
SELECT * FROM checks WHERE rule_name IS NOT NULL
