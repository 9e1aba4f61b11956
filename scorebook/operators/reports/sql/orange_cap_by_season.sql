SELECT DISTINCT ON (season) season, batter AS orange_cap_winner, runs AS total_runs, matches_played, strike_rate
FROM {{batting_by_scope}} WHERE scope = 'season'
ORDER BY runs DESC NULLS LAST, batter NULLS LAST
