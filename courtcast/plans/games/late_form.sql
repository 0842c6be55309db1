-- uses: reported_sides
SELECT league, season, team_id, count(*) FILTER (won) AS late_wins, count(*) FILTER (NOT won) AS late_losses,
       avg(won::INT) AS late_win_rate
FROM reported_sides WHERE day_num > 100 GROUP BY ALL
