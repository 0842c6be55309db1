-- Wrapping a value in a list makes null count as one of the distinct values.
-- uses: reported_sides
SELECT 'bracket_entries' AS table_name, league, season, team_id, count(*) AS row_count,
       count(DISTINCT [line_code]) AS variants
FROM bracket_entries GROUP BY league, season, team_id HAVING count(*) > 1
UNION ALL
SELECT 'team_conferences', league, season, team_id, count(*), count(DISTINCT [conf_abbrev])
FROM team_conferences GROUP BY league, season, team_id HAVING count(*) > 1
UNION ALL
SELECT 'regular_games', league, season, team_id, count(DISTINCT game_seq),
       count(*) OVER (PARTITION BY season, team_id) AS leagues
FROM reported_sides GROUP BY league, season, team_id QUALIFY leagues > 1
