SELECT bowler, matches_played, wickets, economy_rate FROM {{bowling_by_scope}} WHERE scope = 'career' AND wickets >= 50
