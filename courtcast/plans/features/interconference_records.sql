-- uses: conference_members, conference_strength, scored_sides
WITH placed AS (SELECT * FROM conference_members JOIN conference_strength USING (league, season, conf_abbrev))
SELECT s.league, s.season, a.conf_abbrev, b.conf_abbrev AS opp_conf_abbrev, count(*) FILTER (won = 1) AS wins,
       count(*) FILTER (won = 0) AS losses, avg(margin) AS avg_margin,
       any_value(a.conf_avg_elo - b.conf_avg_elo) AS elo_gap
FROM scored_sides s
JOIN placed a ON a.league = s.league AND a.season = s.season AND a.team_id = s.team_id
JOIN placed b ON b.league = s.league AND b.season = s.season AND b.team_id = s.opp_id
WHERE a.conf_abbrev <> b.conf_abbrev GROUP BY ALL
