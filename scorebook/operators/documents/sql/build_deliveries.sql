SELECT * EXCLUDE (place) FROM {{placed_deliveries}}
