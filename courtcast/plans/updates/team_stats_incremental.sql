-- uses: reported_sides, team_season_stats
SELECT * FROM team_season_stats JOIN (
    SELECT league, season, team_id,
           CASE WHEN min(day_num) > 100 THEN 'inserted' WHEN max(day_num) > 100 THEN 'updated' ELSE 'unchanged'
           END AS merge_action
    FROM reported_sides GROUP BY ALL
) USING (league, season, team_id)
