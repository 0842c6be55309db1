-- uses: conference_members, conference_strength, late_form
SELECT league, season, team_id, coalesce(conf_avg_elo, 0) AS conf_avg_elo, coalesce(late_win_rate, 0) AS late_win_rate
FROM conference_members
LEFT JOIN conference_strength USING (league, season, conf_abbrev)
LEFT JOIN late_form USING (league, season, team_id)
