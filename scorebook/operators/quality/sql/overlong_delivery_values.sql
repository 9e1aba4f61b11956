SELECT delivery_id, match_id, name, length(value) > if(name IN ('dismissal_kind', 'extra_type'), 50, 100) AS too_long
FROM deliveries UNPIVOT INCLUDE NULLS (value FOR name IN (
    batting_team, bowling_team, batter, bowler, non_striker, dismissal_kind, player_dismissed, fielder, extra_type))
