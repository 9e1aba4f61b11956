SELECT team, win_percentage, unnest(['won', 'lost']) AS outcome, unnest([matches_won, matches_lost]) AS match_count
FROM {{team_performance}}
