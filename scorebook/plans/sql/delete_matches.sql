SELECT match_id, has_match, delivery_count FROM {{load_warehouse}} ANTI JOIN match_removals USING (match_id)
