SELECT bowler, sum(total_runs - extra_runs)::BIGINT AS runs_off_the_bat, sum(charged)::BIGINT AS runs_charged
FROM {{scored_deliveries}} GROUP BY ALL
