WITH pairs AS (
    SELECT batter, bowler, count(DISTINCT match_id) AS match_count, count(*) AS balls_faced,
           sum(coalesce(batsman_runs, 0))::BIGINT AS runs, count(*) FILTER (bowlers_wicket) AS dismissals
    FROM {{scored_deliveries}} WHERE batter IS NOT NULL AND bowler IS NOT NULL GROUP BY ALL)
SELECT *, round(10000 * runs / balls_faced) / 100 AS strike_rate,
       round(10000 * sum(runs) OVER others / sum(balls_faced) OVER others) / 100 AS strike_rate_vs_others
FROM pairs
WINDOW others AS (PARTITION BY batter ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
