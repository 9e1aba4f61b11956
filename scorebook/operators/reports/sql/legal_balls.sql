SELECT match_id, inning, count(*) AS delivery_count, count(*) FILTER (legal) AS legal_balls
FROM {{scored_deliveries}} GROUP BY ALL
