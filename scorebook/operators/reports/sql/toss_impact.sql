SELECT *, round(10000 * toss_winner_wins / total_matches) / 100 AS toss_winner_win_percentage
FROM (SELECT toss_decision, count(*) AS total_matches, count(*) FILTER (winner = toss_winner) AS toss_winner_wins
      FROM cricket_matches GROUP BY ALL)
