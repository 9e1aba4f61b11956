SELECT season, count(DISTINCT match_id) AS total_matches, sum(d.total_runs)::BIGINT AS total_runs,
       count(*) FILTER (batsman_runs = 4) AS total_fours, count(*) FILTER (batsman_runs = 6) AS total_sixes,
       round(600 * sum(d.total_runs) / nullif(count(*) FILTER (legal), 0)) / 100 AS season_run_rate
FROM {{scored_deliveries}} d JOIN cricket_matches USING (match_id)
GROUP BY season
