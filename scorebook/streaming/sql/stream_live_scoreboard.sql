SELECT match_id, inning, sum(coalesce(total_runs, 0))::BIGINT AS runs, sum(is_wicket)::BIGINT AS wickets,
       count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'noballs')) AS legal_balls,
       round(600 * runs / nullif(legal_balls, 0)) / 100 AS run_rate,
       last(batter ORDER BY over_no, ball) AS last_batter, last(bowler ORDER BY over_no, ball) AS last_bowler
FROM {{stream_current_balls}} GROUP BY match_id, inning
