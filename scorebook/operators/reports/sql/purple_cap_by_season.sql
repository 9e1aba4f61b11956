SELECT DISTINCT ON (season) season, bowler AS purple_cap_winner, wickets, matches_played, economy_rate
FROM {{bowling_by_scope}} WHERE scope = 'season'
ORDER BY wickets DESC, economy_rate NULLS LAST, bowler NULLS LAST
