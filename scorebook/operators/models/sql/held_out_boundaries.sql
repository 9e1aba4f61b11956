SELECT delivery_id, batsman_runs IN (4, 6) AS is_boundary
FROM deliveries JOIN cricket_matches USING (match_id) WHERE batsman_runs IS NOT NULL AND match_date >= DATE '2023-01-01'
