SELECT match_id, season, team1, team2, winner, city, count(delivery_id) AS delivery_count,
       coalesce(sum(total_runs), 0)::BIGINT AS total_runs, coalesce(sum(is_wicket), 0)::BIGINT AS wickets,
       min(delivery_id) AS first_delivery_id, max(delivery_id) AS last_delivery_id
FROM {{rebuilt_matches}} LEFT JOIN {{rebuilt_deliveries}} USING (match_id)
GROUP BY ALL
