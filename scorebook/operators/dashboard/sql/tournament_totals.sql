SELECT count(DISTINCT match_id) AS total_matches, coalesce(sum(total_runs), 0)::BIGINT AS total_runs,
       count(*) FILTER (batsman_runs = 4) AS total_fours, count(*) FILTER (batsman_runs = 6) AS total_sixes
FROM deliveries SEMI JOIN cricket_matches USING (match_id)
