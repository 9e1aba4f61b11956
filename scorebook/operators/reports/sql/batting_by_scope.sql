WITH scoped AS (
    SELECT unnest(['career', phase, CASE WHEN m.match_id IS NOT NULL THEN 'season' END]) AS scope, d.*, season
    FROM {{scored_deliveries}} d LEFT JOIN cricket_matches m ON m.match_id = d.match_id),
sums AS (
    SELECT scope, CASE WHEN scope = 'season' THEN season END AS season, batter,
           count(DISTINCT match_id) AS matches_played, sum(batsman_runs)::BIGINT AS runs, count(*) AS balls_faced,
           count(*) FILTER (batsman_runs = 4) AS fours, count(*) FILTER (batsman_runs = 6) AS sixes,
           count(*) FILTER (player_dismissed = batter) AS dismissals
    FROM scoped GROUP BY 1, 2, 3)
SELECT *, round(10000 * runs / balls_faced) / 100 AS strike_rate,
       round(100 * runs / nullif(dismissals, 0)) / 100 AS average
FROM sums
