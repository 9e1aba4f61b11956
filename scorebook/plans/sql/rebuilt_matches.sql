WITH cricket_matches AS MATERIALIZED {{build_matches}},
deliveries AS MATERIALIZED (SELECT place AS delivery_id, * FROM {{placed_deliveries}})
SELECT * FROM cricket_matches
WHERE match_id NOT IN (SELECT match_id FROM {{overlong_match_values}} WHERE too_long)
  AND match_id NOT IN (SELECT match_id FROM {{overlong_delivery_values}} WHERE too_long)
