-- uses: matchup_id_parse
WITH games AS (
    SELECT season, w_team_id, l_team_id, w_score - l_score AS margin, true AS regular FROM regular_games
    UNION ALL
    SELECT season, w_team_id, l_team_id, w_score - l_score, false FROM tourney_games
), sides AS (
    SELECT season, regular, w_team_id AS team_id, l_team_id AS opp_id, margin, true AS won FROM games
    UNION ALL
    SELECT season, regular, l_team_id, w_team_id, -margin, false FROM games
)
SELECT row_seq, count(margin) AS meetings, count(*) FILTER (won) AS team1_wins, avg(margin) AS avg_margin,
       max(s.season) AS last_season
FROM matchup_id_parse r
LEFT JOIN (SELECT * FROM sides WHERE margin IS NOT NULL AND team_id <> opp_id) s
  ON s.team_id = r.team1_id AND s.opp_id = r.team2_id AND s.season - regular::INT < r.season
WHERE is_valid GROUP BY row_seq
