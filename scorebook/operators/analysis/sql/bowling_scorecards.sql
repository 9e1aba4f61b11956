WITH overs AS (
    SELECT match_id, inning, bowler, over_no, count(*) FILTER (legal) AS balls,
           count(*) FILTER (bowlers_wicket) AS taken,
           sum(coalesce(batsman_runs, 0) + if(legal, 0, coalesce(extra_runs, 0))) AS runs
    FROM {{scored_deliveries}} WHERE bowler IS NOT NULL GROUP BY ALL)
SELECT match_id, inning, bowler, sum(balls)::BIGINT AS legal_balls,
       count(over_no) FILTER (balls >= 6 AND runs = 0) AS maidens, sum(runs)::BIGINT AS runs_conceded,
       sum(taken)::BIGINT AS wickets, round(600 * runs_conceded / nullif(legal_balls, 0)) / 100 AS economy
FROM overs GROUP BY match_id, inning, bowler
