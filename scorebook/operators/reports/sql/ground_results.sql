SELECT venue, city, count(*) AS total_matches, count(*) FILTER (result_type = 'runs') AS won_batting_first,
       count(*) FILTER (result_type = 'wickets') AS won_chasing
FROM cricket_matches GROUP BY ALL HAVING total_matches >= 10
