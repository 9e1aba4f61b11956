SELECT row_number() OVER (ORDER BY match_id, place) AS delivery_id, * EXCLUDE (place)
FROM {{placed_deliveries}} SEMI JOIN {{rebuilt_matches}} USING (match_id)
