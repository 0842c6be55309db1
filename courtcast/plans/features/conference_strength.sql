-- uses: conference_members, elo_ratings
SELECT league, season, conf_abbrev, count(*) AS members, count(elo) AS rated_members, avg(elo) AS conf_avg_elo
FROM conference_members LEFT JOIN elo_ratings USING (league, season, team_id)
WHERE conf_abbrev IS NOT NULL GROUP BY ALL
