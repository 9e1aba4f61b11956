WITH feed AS (SELECT * FROM {{stream_current_balls}} WHERE match_id IN (SELECT match_id FROM deliveries)),
official AS (
    SELECT DISTINCT ON (match_id, inning, over_no, ball) * FROM deliveries
    WHERE over_no IS NOT NULL AND match_id IN (SELECT match_id FROM ball_feed) ORDER BY delivery_id)
SELECT match_id, inning, over_no, ball,
       CASE WHEN delivery_id IS NULL THEN 'feed_only'
            WHEN message_id IS NULL THEN 'official_only'
            WHEN f.batter IS DISTINCT FROM o.batter OR f.bowler IS DISTINCT FROM o.bowler
                 OR f.total_runs IS DISTINCT FROM o.total_runs OR f.is_wicket <> o.is_wicket THEN 'differs' END
                     AS status,
       f.total_runs AS feed_runs, o.total_runs AS official_runs
FROM feed f FULL JOIN official o USING (match_id, inning, over_no, ball)
WHERE status IS NOT NULL
