-- uses: elo_ratings, scored_sides
SELECT league, season, team_id, count(*) AS games, avg(won) AS win_rate, avg(elo) AS opp_avg_elo,
       avg(rate_elsewhere) AS opp_win_rate
FROM (
    SELECT s.*, r.elo, (
        SELECT avg(o.won) FROM scored_sides o
        WHERE o.league = s.league AND o.season = s.season AND o.team_id = s.opp_id AND o.opp_id <> s.team_id
    ) AS rate_elsewhere
    FROM scored_sides s JOIN elo_ratings r ON r.league = s.league AND r.season = s.season AND r.team_id = s.opp_id
)
GROUP BY ALL
