SELECT grouping(season, batting_team, phase)::INT AS rolled_up, season, batting_team, phase,
       count(DISTINCT match_id) AS match_count, coalesce(sum(d.total_runs), 0)::BIGINT AS total_runs,
       count(*) FILTER (batsman_runs = 4) AS fours, count(*) FILTER (batsman_runs = 6) AS sixes,
       sum(is_wicket)::BIGINT AS wickets,
       round(600 * coalesce(sum(d.total_runs), 0) / nullif(count(*) FILTER (legal), 0)) / 100 AS run_rate
FROM {{scored_deliveries}} d JOIN cricket_matches USING (match_id)
GROUP BY CUBE (season, batting_team, phase)
HAVING count(*) > 0
