WITH innings AS (
    SELECT season, match_id, inning, batting_team, bowling_team, sum(coalesce(total_runs, 0)) AS runs,
           if(sum(is_wicket) >= 10, 120, count(*) FILTER (legal)) AS balls
    FROM {{scored_deliveries}} JOIN cricket_matches USING (match_id)
    WHERE inning IN (1, 2) AND batting_team IS NOT NULL AND bowling_team IS NOT NULL
      AND stage IS NULL AND result_type IN ('runs', 'wickets', 'tie')
    GROUP BY season, match_id, inning, batting_team, bowling_team),
sides(season, team, scored, faced, conceded, bowled) AS (
    SELECT season, batting_team, runs, balls, 0, 0 FROM innings
    UNION ALL
    SELECT season, bowling_team, 0, 0, runs, balls FROM innings)
SELECT season, team, sum(scored)::BIGINT AS runs_for, sum(faced)::BIGINT AS balls_faced,
       sum(conceded)::BIGINT AS runs_against, sum(bowled)::BIGINT AS balls_bowled,
       6 * (runs_for / nullif(balls_faced, 0) - runs_against / nullif(balls_bowled, 0)) AS net_run_rate
FROM sides GROUP BY season, team
