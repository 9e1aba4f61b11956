SELECT bowler, sum(is_wicket)::BIGINT AS wickets_fallen, count(*) FILTER (bowlers_wicket) AS wickets
FROM {{scored_deliveries}} GROUP BY ALL
