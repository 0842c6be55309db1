-- uses: game_metrics, scored_sides
WITH RECURSIVE sides AS MATERIALIZED (
    SELECT s.league, s.season, team_id, opp_id, if(won = 1, w_oe - l_oe, l_oe - w_oe) AS net
    FROM scored_sides s JOIN game_metrics USING (game_seq) WHERE w_poss >= 1 AND l_poss >= 1
), passes (pass, league, season, team_id, games, raw_net, adjusted_net) AS (
    SELECT 0, league, season, team_id, count(*), avg(net), 0e0 FROM sides GROUP BY league, season, team_id
    UNION ALL
    SELECT p.pass + 1, s.league, s.season, s.team_id, count(*), avg(net), sum(net + p.adjusted_net) / (count(*) + 1)
    FROM sides s JOIN passes p ON p.league = s.league AND p.season = s.season AND p.team_id = s.opp_id
    WHERE p.pass < 10 GROUP BY ALL
)
SELECT * EXCLUDE (pass) FROM passes WHERE pass = 10
