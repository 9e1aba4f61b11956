WITH paused AS (
    SELECT *, epoch_us(bowled_at) - epoch_us(lag(bowled_at) OVER (PARTITION BY match_id
          ORDER BY bowled_at)) > 600000000 AS resumed
    FROM {{first_reports}}),
numbered AS (SELECT *, count(*) FILTER (resumed) OVER (PARTITION BY match_id ORDER BY bowled_at) AS session_no
      FROM paused)
SELECT match_id, min(bowled_at) AS session_start, max(bowled_at) AS session_end, count(*) AS balls,
       sum(coalesce(total_runs, 0))::BIGINT AS runs, sum(is_wicket)::BIGINT AS wickets
FROM numbered GROUP BY match_id, session_no
