SELECT match_id, winner, result_type, result_margin FROM {{build_matches}}
