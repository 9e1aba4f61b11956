SELECT match_id, coalesce(sum(total_runs) FILTER (over_no BETWEEN 0 AND 9), 0)::BIGINT AS halfway_runs,
       coalesce(sum(is_wicket) FILTER (over_no BETWEEN 0 AND 9), 0)::BIGINT AS halfway_wickets,
       coalesce(sum(total_runs), 0)::BIGINT AS final_runs
FROM deliveries JOIN cricket_matches USING (match_id)
WHERE inning = 1 AND result_type IN ('runs', 'wickets', 'tie') AND match_date >= DATE '2023-01-01'
GROUP BY match_id HAVING max(over_no) >= 10
