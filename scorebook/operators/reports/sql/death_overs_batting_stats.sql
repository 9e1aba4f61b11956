SELECT batter, matches_played, runs AS death_runs, balls_faced AS death_balls_faced,
       strike_rate AS death_strike_rate, dismissals, average AS death_average
FROM {{batting_by_scope}} WHERE scope = 'death' AND runs >= 300
