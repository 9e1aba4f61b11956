WITH sides AS (
    SELECT match_id, match_date, winner, unnest(list_distinct([team1, team2])) AS team
    FROM cricket_matches WHERE match_date IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (winner IS DISTINCT FROM team) OVER (PARTITION BY team ORDER BY match_date, match_id)
               AS setbacks
    FROM sides)
SELECT team, count(*) AS streak_length, first(match_id ORDER BY match_date, match_id) AS first_match_id,
       last(match_id ORDER BY match_date, match_id) AS last_match_id, min(match_date) AS first_date,
       max(match_date) AS last_date
FROM numbered WHERE winner = team GROUP BY team, setbacks
QUALIFY row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, setbacks) = 1
