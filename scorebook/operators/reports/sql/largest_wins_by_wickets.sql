SELECT * FROM cricket_matches WHERE result_type = 'wickets' ORDER BY result_margin DESC NULLS FIRST, match_id LIMIT 5
