-- uses: reported_sides
WITH windows AS (
    SELECT game_seq, won, count(ordinal_rank) AS ranks, coalesce(avg(ordinal_rank), 175) AS mean,
           coalesce(min(ordinal_rank), 175)::DOUBLE AS best
    FROM reported_sides s
    LEFT JOIN ordinal_rankings r
      ON r.league = s.league AND r.season = s.season AND r.team_id = s.team_id
     AND r.ranking_day_num BETWEEN s.day_num - 31 AND s.day_num - 1
    GROUP BY ALL
)
SELECT game_seq, w.ranks AS w_rank_count, w.mean AS w_rank_mean, w.best AS w_rank_min,
       l.ranks AS l_rank_count, l.mean AS l_rank_mean, l.best AS l_rank_min
FROM windows w JOIN windows l USING (game_seq) WHERE w.won AND NOT l.won
