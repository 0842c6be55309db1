-- uses: scored_sides
WITH earlier AS (
    SELECT g.game_seq, g.team_id, g.league, g.season, g.day_num, p.won, p.margin, p.day_num AS prior_day,
           row_number() OVER (PARTITION BY g.game_seq, g.team_id ORDER BY p.day_num DESC, p.game_seq DESC) AS age
    FROM scored_sides g
    LEFT JOIN scored_sides p
      ON p.league = g.league AND p.season = g.season AND p.team_id = g.team_id AND p.day_num < g.day_num
)
SELECT game_seq, team_id, league, season, day_num, count(won) AS prior_games, avg(won) AS prior_win_rate,
       avg(margin) AS prior_avg_margin, avg(margin) FILTER (age <= 5) AS last5_avg_margin,
       min(day_num - prior_day) AS rest_days
FROM earlier GROUP BY ALL
