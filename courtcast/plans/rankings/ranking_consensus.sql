-- uses: recent_rankings
SELECT league, season, team_id, count(ordinal_rank) AS rank_count,
       coalesce(avg(ordinal_rank), 0) AS ordinal_rank_mean,
       coalesce(min(ordinal_rank), 0)::DOUBLE AS ordinal_rank_min,
       coalesce(stddev_samp(ordinal_rank), 0) AS ordinal_rank_std
FROM recent_rankings GROUP BY ALL
