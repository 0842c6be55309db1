-- uses: final_ranks
SELECT w.system_name, g.season, count(*) AS games, count(*) FILTER (w.final_rank < l.final_rank) AS right_picks,
       count(*) FILTER (w.final_rank = l.final_rank) AS "ties", (right_picks + "ties" / 2) / games AS accuracy
FROM tourney_games g
JOIN final_ranks w ON w.league = g.league AND w.season = g.season AND w.team_id = g.w_team_id
JOIN final_ranks l
  ON l.league = g.league AND l.season = g.season AND l.team_id = g.l_team_id AND l.system_name = w.system_name
GROUP BY w.system_name, g.season
