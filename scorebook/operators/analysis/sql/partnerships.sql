WITH balls AS (
    SELECT *, (1 + sum(is_wicket) OVER so_far - is_wicket)::BIGINT AS stand_no,
           sum(coalesce(total_runs, 0)) OVER so_far AS score
    FROM {{scored_deliveries}} WINDOW so_far AS (PARTITION BY match_id, inning ORDER BY delivery_id))
SELECT match_id, inning, stand_no, first(batter ORDER BY delivery_id) AS player_a,
       first(non_striker ORDER BY delivery_id) AS player_b, sum(coalesce(total_runs, 0))::BIGINT AS runs,
       count(*) FILTER (legal) AS legal_balls, last(score ORDER BY delivery_id)::BIGINT AS team_score,
       last(is_wicket ORDER BY delivery_id) = 1 AS ended_by_wicket
FROM balls GROUP BY ALL
