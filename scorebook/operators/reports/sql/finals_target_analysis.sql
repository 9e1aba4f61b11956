WITH play AS (
    SELECT match_id, sum(total_runs) FILTER (inning = 1)::BIGINT AS opening,
           sum(total_runs) FILTER (inning = 2)::BIGINT AS reply,
           list(batting_team) FILTER (inning = 2) AS chasers
    FROM deliveries WHERE inning BETWEEN 1 AND 2 GROUP BY match_id)
SELECT season, match_date, opening AS first_innings_score, opening + 1 AS target_set, reply AS second_innings_score,
       winner, result_type, result_margin, if(list_contains(chasers, winner), 'Chased', 'Defended') AS chase_status
FROM cricket_matches JOIN play USING (match_id)
WHERE stage = 'Final'
