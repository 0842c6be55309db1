-- uses: team_features, seed_numbers, elo_ratings, conference_members, ranking_consensus, rating_pools, matchup_id_parse
WITH teams AS (
    SELECT league, season, team_id, pool_id, f.conf_avg_elo,
        (s.seed IS NULL)::INT AS no_seed, (e.elo IS NULL)::INT AS no_elo,
        (nullif(m.conf_abbrev, '') IS NULL)::INT AS no_conference, (coalesce(r.rank_count, 0) = 0)::INT AS no_ranks
    FROM team_features f
    JOIN rating_pools USING (league, team_id)
    LEFT JOIN seed_numbers s USING (league, season, team_id)
    LEFT JOIN elo_ratings e USING (league, season, team_id)
    LEFT JOIN conference_members m USING (league, season, team_id)
    LEFT JOIN ranking_consensus r USING (league, season, team_id)
    QUALIFY count(*) OVER (PARTITION BY season, team_id) = 1
)
SELECT row_seq,
    CASE
        WHEN NOT is_valid THEN 'malformed'
        WHEN a.league IS NULL OR b.league IS NULL THEN 'unknown_team'
        WHEN team1_id = team2_id THEN 'same_team'
        WHEN a.league <> b.league THEN 'cross_league'
        WHEN a.pool_id <> b.pool_id THEN 'unlinked'
        ELSE 'ok'
    END AS status,
    a.no_seed + b.no_seed AS no_seed, a.no_elo + b.no_elo AS no_elo,
    a.no_conference + b.no_conference AS no_conference, a.no_ranks + b.no_ranks AS no_ranks,
    if(abs(a.conf_avg_elo - b.conf_avg_elo) <= 1e-9, 0, a.conf_avg_elo - b.conf_avg_elo) AS conf_avg_elo
FROM matchup_id_parse p
LEFT JOIN teams a ON a.season = p.season AND a.team_id = team1_id
LEFT JOIN teams b ON b.season = p.season AND b.team_id = team2_id
