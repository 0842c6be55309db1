-- uses: final_ranks
SELECT season, a.system_name AS system_a, b.system_name AS system_b, count(*) AS teams,
       avg(abs(a.final_rank - b.final_rank)) AS mean_abs_gap,
       CASE WHEN count(DISTINCT a.final_rank) > 1 AND count(DISTINCT b.final_rank) > 1
            THEN corr(a.final_rank, b.final_rank) END AS correlation
FROM final_ranks a JOIN final_ranks b USING (league, season, team_id)
WHERE a.system_name < b.system_name GROUP BY ALL
