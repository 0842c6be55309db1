-- uses: reported_sides
WITH named AS (
    SELECT 'tourney_games' AS table_name, league, season, unnest([w_team_id, l_team_id]) AS team_id FROM tourney_games
    UNION ALL SELECT 'bracket_entries', league, season, team_id FROM bracket_entries
    UNION ALL SELECT 'team_conferences', league, season, team_id FROM team_conferences
    UNION ALL SELECT 'ordinal_rankings', league, season, team_id FROM ordinal_rankings
), strangers AS (
    SELECT *, count(*) AS mentions FROM named ANTI JOIN reported_sides USING (league, season, team_id) GROUP BY ALL
)
SELECT *, (
    SELECT max(p.season) FROM reported_sides p
    WHERE p.league = s.league AND p.team_id = s.team_id AND p.season < s.season
) AS last_played_season
FROM strangers s
