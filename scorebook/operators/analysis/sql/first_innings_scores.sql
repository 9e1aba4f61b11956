SELECT match_id, sum(coalesce(total_runs, 0))::BIGINT AS first_innings_score FROM deliveries WHERE inning = 1
GROUP BY ALL
