-- uses: rating_pools, reported_sides
WITH active AS (
    SELECT DISTINCT league, season, pool_id, team_id FROM reported_sides JOIN rating_pools USING (league, team_id)
    WHERE season = (SELECT max(season) FROM regular_games)
)
SELECT DISTINCT concat_ws('_', season, a.team_id, b.team_id) AS matchup_id, season, a.team_id AS team1_id,
       b.team_id AS team2_id, 0.5e0 AS pred
FROM active a JOIN active b USING (league, season, pool_id) WHERE a.team_id < b.team_id
