SELECT batter, matches_played, runs AS total_runs, fours, sixes, strike_rate
FROM {{batting_by_scope}} WHERE scope = 'career' AND runs >= 1000
