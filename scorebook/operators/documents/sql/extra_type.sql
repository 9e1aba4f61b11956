SELECT match_id, inning, over_no, ball, extra_type FROM {{stated_balls}}
