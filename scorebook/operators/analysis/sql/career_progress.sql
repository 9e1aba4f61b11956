WITH scores AS (
    SELECT batter, match_id, match_date, sum(coalesce(batsman_runs, 0))::BIGINT AS runs
    FROM deliveries JOIN cricket_matches USING (match_id) WHERE batter IS NOT NULL AND match_date IS NOT NULL
    GROUP BY ALL),
careers AS (
    SELECT batter, match_id, match_date, row_number() OVER career AS career_match_no, runs,
           (sum(runs) OVER career)::BIGINT AS career_runs,
           round(100 * sum(runs) OVER (career ROWS 4 PRECEDING) / count(*) OVER (career ROWS 4 PRECEDING)) / 100
               AS recent_mean
    FROM scores WINDOW career AS (PARTITION BY batter ORDER BY match_date, match_id))
SELECT *, list_max(list_filter(range(1000, career_runs + 1, 1000), lambda mark: mark > career_runs - runs)) AS milestone
FROM careers
