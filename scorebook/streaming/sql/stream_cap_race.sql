SELECT season, row_number() OVER (PARTITION BY season ORDER BY runs DESC, batter) AS race_position,
       batter, runs AS total_runs, balls_faced
FROM (SELECT season, batter, sum(coalesce(batsman_runs, 0))::BIGINT AS runs, count(*) AS balls_faced
      FROM {{stream_current_balls}} LEFT JOIN cricket_matches USING (match_id) WHERE batter IS NOT NULL GROUP BY ALL)
QUALIFY race_position <= 10
