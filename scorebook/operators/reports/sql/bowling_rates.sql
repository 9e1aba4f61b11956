SELECT bowler, matches_played, wickets, economy, bowling_average, strike_rate
FROM {{bowling_by_scope}} WHERE scope = 'career'
