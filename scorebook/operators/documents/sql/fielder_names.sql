SELECT match_id, inning, over_no, ball, dismissal_kind, fielder FROM {{stated_balls}} WHERE is_wicket = 1
