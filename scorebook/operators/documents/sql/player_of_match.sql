SELECT match_id, player_of_match FROM {{stated_matches}}
