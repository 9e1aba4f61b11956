SELECT bowler, matches_played, wickets AS death_wickets, balls AS death_balls_bowled,
       conceded AS death_runs_conceded, economy AS death_economy,
       bowling_average AS death_bowling_average, strike_rate AS death_strike_rate
FROM {{bowling_by_scope}} WHERE scope = 'death' AND wickets >= 20
