-- uses: seed_numbers
WITH seeded AS (
    SELECT g.league, w_score - l_score AS margin, coalesce(w.seed, 20) AS w_seed, coalesce(l.seed, 20) AS l_seed
    FROM tourney_games g
    LEFT JOIN seed_numbers w ON w.league = g.league AND w.season = g.season AND w.team_id = g.w_team_id
    LEFT JOIN seed_numbers l ON l.league = g.league AND l.season = g.season AND l.team_id = g.l_team_id
)
SELECT league, least(w_seed, l_seed) AS better_seed, greatest(w_seed, l_seed) AS worse_seed, count(*) AS games,
       count(*) FILTER (w_seed > l_seed) AS upsets, avg((w_seed > l_seed)::INT) AS upset_rate,
       avg(if(w_seed < l_seed, margin, -margin)) AS avg_margin
FROM seeded WHERE w_seed <> l_seed GROUP BY ALL
