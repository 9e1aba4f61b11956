SELECT *, row_number() OVER (PARTITION BY season ORDER BY -total_points, -total_wins, team NULLS LAST)
           AS league_position
FROM (SELECT season, team, sum(points)::BIGINT AS total_points, sum(won)::BIGINT AS total_wins
      FROM {{team_appearances}} WHERE stage IS NULL GROUP BY ALL)
