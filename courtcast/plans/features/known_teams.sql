-- The team ids that belong to exactly one league in a season.
-- uses: team_features
SELECT * FROM team_features QUALIFY count(*) OVER (PARTITION BY season, team_id) = 1
