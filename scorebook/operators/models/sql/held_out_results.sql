SELECT match_id, winner = team1 AS team1_won
FROM cricket_matches WHERE team1 <> team2 AND winner IN (team1, team2) AND match_date >= DATE '2023-01-01'
