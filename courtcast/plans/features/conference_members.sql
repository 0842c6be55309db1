-- Each team-season's newest conference; an empty name is none.
SELECT league, season, team_id, nullif(conf_abbrev, '') AS conf_abbrev
FROM team_conferences QUALIFY row_seq = max(row_seq) OVER (PARTITION BY league, season, team_id)
