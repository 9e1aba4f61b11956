SELECT *, matches_played - matches_won AS matches_lost,
       round(10000 * matches_won / matches_played) / 100 AS win_percentage
FROM (SELECT team, count(*) AS matches_played, (SELECT count(*) FROM cricket_matches WHERE winner = team) AS matches_won
      FROM {{team_appearances}} GROUP BY team)
