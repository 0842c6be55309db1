-- uses: elo_ratings, matchup_id_parse, reported_sides
WITH known AS (
    SELECT season, team_id, coalesce(max(elo), 1400) AS elo
    FROM reported_sides LEFT JOIN elo_ratings USING (league, season, team_id)
    GROUP BY ALL HAVING count(DISTINCT league) = 1
)
SELECT row_seq, matchup_id, a.elo AS elo1, b.elo AS elo2,
       CASE WHEN elo1 IS NULL OR elo2 IS NULL THEN 0.5
            ELSE least(greatest(1 / (1 + pow(10, (elo2 - elo1) / 400)), 0.025), 0.975) END AS pred
FROM matchup_id_parse r
LEFT JOIN known a ON a.season = r.season AND a.team_id = r.team1_id
LEFT JOIN known b ON b.season = r.season AND b.team_id = r.team2_id
WHERE is_valid
