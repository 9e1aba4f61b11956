SELECT match_id, inning, over_no, ball, place, batter, bowler, non_striker FROM {{stated_balls}}
