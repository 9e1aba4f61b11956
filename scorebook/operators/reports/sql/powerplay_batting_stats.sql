SELECT batter, matches_played, runs AS powerplay_runs, balls_faced AS powerplay_balls_faced,
       strike_rate AS powerplay_strike_rate, dismissals, average AS powerplay_average
FROM {{batting_by_scope}} WHERE scope = 'powerplay' AND runs >= 300
