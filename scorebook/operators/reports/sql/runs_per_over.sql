SELECT match_id, inning, round(600 * sum(total_runs) / nullif(count(*) FILTER (legal), 0)) / 100 AS run_rate
FROM {{scored_deliveries}} GROUP BY ALL
