-- uses: elo_ratings
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY league, season ORDER BY round(elo, 6) DESC, team_id) AS place,
           dense_rank() OVER (PARTITION BY league ORDER BY season) AS season_no
    FROM elo_ratings
)
SELECT n.league, n.season, n.place, n.team_id, n.elo, p.place AS previous_place
FROM placed n
LEFT JOIN placed p ON p.league = n.league AND p.team_id = n.team_id AND p.season_no = n.season_no - 1
WHERE n.place <= 25
