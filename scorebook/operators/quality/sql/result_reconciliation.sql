WITH scores AS (
    SELECT match_id, sum(coalesce(total_runs, 0))::BIGINT AS second_innings_score, sum(is_wicket)::BIGINT AS lost
    FROM deliveries WHERE inning = 2 GROUP BY ALL),
derived AS (
    SELECT match_id, result_type, result_margin, first_innings_score, second_innings_score,
           CASE sign(first_innings_score - second_innings_score) WHEN 1 THEN 'runs'
               WHEN -1 THEN 'wickets' ELSE 'tie' END
               AS derived_result,
           CASE derived_result WHEN 'runs' THEN first_innings_score - second_innings_score
               WHEN 'wickets' THEN 10 - lost END
               AS derived_margin
    FROM cricket_matches JOIN {{first_innings_scores}} USING (match_id) JOIN scores USING (match_id)
    WHERE result_type IN ('runs', 'wickets', 'tie'))
SELECT * FROM derived WHERE derived_result <> result_type OR derived_margin IS DISTINCT FROM result_margin
