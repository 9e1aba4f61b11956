SELECT batter, matches_played, runs, balls_faced, dismissals, strike_rate, average
FROM {{batting_by_scope}} WHERE scope = 'career'
