SELECT match_id, bool_or(m.match_id IS NOT NULL) AS has_match, count(delivery_id) AS delivery_count,
       coalesce(sum(total_runs), 0)::BIGINT AS total_runs
FROM cricket_matches m FULL JOIN deliveries USING (match_id)
GROUP BY ALL
