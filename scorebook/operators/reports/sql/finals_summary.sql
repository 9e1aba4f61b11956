SELECT team, count(*) AS finals_reached, count(*) FILTER (won = 1) AS finals_won,
       count(*) FILTER (won = 0) AS finals_lost,
       round(10000 * finals_won / finals_reached) / 100 AS win_percentage
FROM {{team_appearances}} WHERE stage = 'Final' GROUP BY team
