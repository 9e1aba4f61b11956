WITH scoped AS (
    SELECT unnest(['career', phase, CASE WHEN m.match_id IS NOT NULL THEN 'season' END]) AS scope, d.*, season
    FROM {{scored_deliveries}} d LEFT JOIN cricket_matches m ON m.match_id = d.match_id),
sums AS (
    SELECT scope, CASE WHEN scope = 'season' THEN season END AS season, bowler,
           count(DISTINCT match_id) AS matches_played, count(*) FILTER (bowlers_wicket) AS wickets,
           count(*) FILTER (legal) AS balls, sum(total_runs - extra_runs) AS off_bat, sum(charged)::BIGINT AS conceded
    FROM scoped GROUP BY 1, 2, 3)
SELECT *,
       round(600 * off_bat / nullif(balls, 0)) / 100 AS economy_rate,
       round(600 * conceded / nullif(balls, 0)) / 100 AS economy,
       round(100 * conceded / nullif(wickets, 0)) / 100 AS bowling_average,
       round(100 * balls / nullif(wickets, 0)) / 100 AS strike_rate
FROM sums
