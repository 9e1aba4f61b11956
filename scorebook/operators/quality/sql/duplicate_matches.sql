WITH accounts AS (
    SELECT match_id, match_date, list_sort([team1, team2]) AS teams,
           list(coalesce(total_runs, 0) ORDER BY delivery_id) AS runs
    FROM cricket_matches JOIN deliveries USING (match_id)
    WHERE inning = 1 AND match_date IS NOT NULL AND team1 IS NOT NULL AND team2 IS NOT NULL GROUP BY ALL)
SELECT match_id, min(match_id) OVER copies AS kept_match_id, count(*) OVER copies AS copy_count
FROM accounts WINDOW copies AS (PARTITION BY match_date, teams, runs)
QUALIFY match_id > kept_match_id
