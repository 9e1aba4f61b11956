SELECT match_id, name, length(value) > CASE WHEN name IN ('season', 'toss_decision') THEN 20
                                            WHEN name IN ('result_type', 'stage') THEN 50
                                            WHEN name = 'venue' THEN 200 ELSE 100 END AS too_long
FROM cricket_matches UNPIVOT INCLUDE NULLS (value FOR name IN (
    season, team1, team2, toss_winner, toss_decision, winner, result_type, player_of_match, venue, city, stage))
