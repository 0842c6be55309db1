-- uses: recent_rankings
WITH votes AS (
    SELECT league, season, team_id, system_name, first(ordinal_rank ORDER BY ranking_day_num DESC, ordinal_rank) AS vote
    FROM recent_rankings WHERE ordinal_rank IS NOT NULL GROUP BY ALL
)
SELECT league, season, team_id, count(*) AS systems, avg(vote) AS mean_rank, median(vote::DOUBLE) AS median_rank,
       rank() OVER (PARTITION BY league, season ORDER BY median_rank) AS place
FROM votes GROUP BY league, season, team_id
