-- Each system's last rank of a team in a season; of several on that day, the best.
SELECT league, season, team_id, system_name,
       first(ordinal_rank ORDER BY ranking_day_num DESC, ordinal_rank) AS final_rank
FROM ordinal_rankings WHERE ordinal_rank IS NOT NULL GROUP BY ALL
