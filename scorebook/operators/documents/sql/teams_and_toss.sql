SELECT match_id, team1, team2, toss_winner, toss_decision FROM {{build_matches}}
