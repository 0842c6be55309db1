SELECT *, max(ranking_day_num) OVER (PARTITION BY league, season) AS last_day
FROM ordinal_rankings QUALIFY ranking_day_num >= last_day - 30
