WITH raw_matches AS MATERIALIZED (SELECT match_id, doc FROM {{winning_files}}),
cricket_matches AS {{stated_matches}},
deliveries AS {{stated_balls}}
SELECT * FROM {{season_trends}}
