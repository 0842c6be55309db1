-- uses: elo_ratings, scored_sides
SELECT league, season, team_id,
       coalesce(1500 + 0.75 * (lag(elo) OVER (PARTITION BY league, team_id ORDER BY season) - 1500), 1500) AS start_elo,
       coalesce(played, 0) AS games, elo
FROM elo_ratings
LEFT JOIN (SELECT league, season, team_id, count(*) AS played FROM scored_sides GROUP BY ALL)
    USING (league, season, team_id)
QUALIFY season = max(season) OVER (PARTITION BY league)
