SELECT match_id, match_no, stage FROM {{stated_matches}}
