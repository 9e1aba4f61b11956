WITH states AS (
    SELECT delivery_id, match_id, first_innings_score + 1 AS target,
           (sum(coalesce(total_runs, 0)) OVER so_far)::BIGINT AS score, (sum(is_wicket) OVER so_far)::BIGINT AS wickets,
           greatest(120 - count(*) FILTER (legal) OVER so_far, 0) AS balls_left
    FROM {{scored_deliveries}} JOIN {{first_innings_scores}} USING (match_id)
    WHERE inning = 2 WINDOW so_far AS (PARTITION BY match_id ORDER BY delivery_id))
SELECT *, greatest(target - score, 0) AS runs_needed,
       round(600 * runs_needed / nullif(balls_left, 0)) / 100 AS required_rate
FROM states
