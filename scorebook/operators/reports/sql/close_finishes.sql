SELECT winner, result_type, result_margin, venue
FROM cricket_matches
WHERE CASE result_type WHEN 'runs' THEN result_margin <= 3 WHEN 'wickets' THEN result_margin = 1 END
ORDER BY match_id LIMIT 10
