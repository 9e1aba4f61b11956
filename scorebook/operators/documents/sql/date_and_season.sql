SELECT match_id, match_date, season FROM {{stated_matches}}
