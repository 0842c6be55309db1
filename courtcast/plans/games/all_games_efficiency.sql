-- uses: game_metrics, scored_sides
WITH sides AS (
    SELECT s.league, s.season, s.team_id,
           if(won = 1, w_score, l_score) AS points, if(won = 1, l_score, w_score) AS opp_points,
           if(won = 1, w_poss, l_poss) AS poss, if(won = 1, l_poss, w_poss) AS opp_poss
    FROM scored_sides s JOIN game_metrics USING (game_seq) JOIN regular_games USING (game_seq)
    WHERE w_poss >= 1 AND l_poss >= 1
)
SELECT league, season, team_id, count(*) AS games, avg(points) AS points_for, avg(opp_points) AS points_against,
       avg(poss) AS pace, 100 * sum(points) / sum(poss) AS off_rating,
       100 * sum(opp_points) / sum(opp_poss) AS def_rating, off_rating - def_rating AS net_efficiency
FROM sides GROUP BY league, season, team_id
