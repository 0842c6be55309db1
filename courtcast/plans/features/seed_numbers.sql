SELECT league, season, team_id, line_code, TRY_CAST(regexp_extract(line_code, '[0-9]+') AS DOUBLE) AS seed
FROM bracket_entries QUALIFY row_seq = max(row_seq) OVER (PARTITION BY league, season, team_id)
