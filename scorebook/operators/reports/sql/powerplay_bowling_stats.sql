SELECT bowler, matches_played, wickets AS powerplay_wickets, balls AS powerplay_balls_bowled,
       conceded AS powerplay_runs_conceded, economy AS powerplay_economy,
       bowling_average AS powerplay_bowling_average, strike_rate AS powerplay_strike_rate
FROM {{bowling_by_scope}} WHERE scope = 'powerplay' AND wickets >= 15
