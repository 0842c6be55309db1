-- uses: reported_sides
WITH RECURSIVE links AS (
    SELECT DISTINCT league, team_id, opp_id FROM reported_sides
), reach (league, team_id, reached) AS (
    SELECT league, team_id, team_id FROM links
    UNION
    SELECT r.league, r.team_id, l.opp_id FROM reach r JOIN links l ON l.league = r.league AND l.team_id = r.reached
), members AS (
    SELECT league, team_id, min(reached) AS pool_id, count(*) AS pool_teams FROM reach GROUP BY ALL
), sizes AS (
    SELECT league, pool_id, count(DISTINCT game_seq) AS pool_games
    FROM reported_sides JOIN members USING (league, team_id) GROUP BY ALL
)
SELECT league, team_id, pool_id, pool_teams, pool_games FROM members JOIN sizes USING (league, pool_id)
