SELECT * FROM cricket_matches WHERE result_type = 'runs' ORDER BY result_margin DESC NULLS FIRST, match_id LIMIT 5
