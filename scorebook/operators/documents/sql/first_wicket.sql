SELECT match_id, inning, over_no, ball, is_wicket, dismissal_kind, player_dismissed FROM {{stated_balls}}
