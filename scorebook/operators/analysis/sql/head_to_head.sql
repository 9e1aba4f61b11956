SELECT team_a, team_b, count(*) AS match_count, count(*) FILTER (winner = team_a) AS team_a_wins,
       count(*) FILTER (winner = team_b) AS team_b_wins,
       count(*) FILTER (winner IS NULL OR winner NOT IN (team_a, team_b)) AS undecided, max(match_date) AS last_met
FROM (SELECT *, least(team1, team2) AS team_a, greatest(team1, team2) AS team_b FROM cricket_matches
      WHERE team1 <> team2)
GROUP BY ALL
