SELECT DISTINCT match_id, over_no,
       (first_innings_score + 1 - sum(coalesce(total_runs, 0)) OVER so_far)::BIGINT AS runs_needed,
       (sum(is_wicket) OVER so_far)::BIGINT AS wickets, result_type = 'wickets' AS chase_won
FROM deliveries JOIN cricket_matches USING (match_id) JOIN {{first_innings_scores}} USING (match_id)
WHERE inning = 2 AND over_no IS NOT NULL AND result_type IN ('runs', 'wickets') AND match_date >= DATE '2023-01-01'
WINDOW so_far AS (PARTITION BY match_id ORDER BY over_no)
