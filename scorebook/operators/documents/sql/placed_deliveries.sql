SELECT place, match_id, inning, batting_team, bowling_team, over_no, ball, batter, bowler, non_striker,
       batsman_runs, extra_runs, total_runs, is_wicket, dismissal_kind, player_dismissed, fielder, extra_type
FROM {{stated_balls}} JOIN {{innings_sides}} USING (match_id, inning)
