SELECT match_id, inning, batting_team, sum(total_runs)::BIGINT AS inning_runs
FROM deliveries WHERE inning BETWEEN 1 AND 2 GROUP BY ALL
