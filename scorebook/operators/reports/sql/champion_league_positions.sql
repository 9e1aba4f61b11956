SELECT season, team AS champion, league_position AS champion_league_position,
       total_points AS champion_points, total_wins AS champion_wins
FROM {{league_standings}} NATURAL JOIN (SELECT season, winner AS team FROM cricket_matches WHERE stage = 'Final')
