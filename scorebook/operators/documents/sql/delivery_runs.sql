SELECT match_id, inning, over_no, ball, batsman_runs, extra_runs, total_runs FROM {{stated_balls}}
