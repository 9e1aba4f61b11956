WITH applied AS MATERIALIZED {{build_matches}}
SELECT match_id, if(match_id IN (SELECT match_id FROM cricket_matches), 'replaced', 'inserted') AS action, season,
       winner,
       count(ball) AS delivery_count, coalesce(sum(total_runs), 0)::BIGINT AS total_runs
FROM applied LEFT JOIN {{stated_balls}} USING (match_id)
GROUP BY match_id, season, winner
UNION ALL
SELECT match_id, 'kept', season, winner, count(ball), coalesce(sum(total_runs), 0)::BIGINT
FROM cricket_matches LEFT JOIN deliveries USING (match_id)
WHERE match_id NOT IN (SELECT match_id FROM applied)
GROUP BY match_id, season, winner
