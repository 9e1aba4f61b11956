WITH means AS (
    SELECT venue, city, inning, round(10 * sum(total_runs) / count(DISTINCT match_id)) / 10 AS score
    FROM deliveries JOIN cricket_matches USING (match_id) WHERE total_runs IS NOT NULL GROUP BY ALL)
SELECT *,
       round(10000 * won_batting_first / total_matches) / 100 AS bat_first_win_pct,
       round(10000 * won_chasing / total_matches) / 100 AS chase_win_pct,
       (SELECT score FROM means WHERE venue = g.venue AND city = g.city AND inning = 1) AS avg_1st_innings_score,
       (SELECT score FROM means WHERE venue = g.venue AND city = g.city AND inning = 2) AS avg_2nd_innings_score
FROM {{ground_results}} g
