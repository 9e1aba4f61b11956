SELECT DISTINCT later.message_id, earlier.message_id AS amended_message_id, match_id,
       coalesce(later.total_runs, 0) - coalesce(earlier.total_runs, 0) AS runs_change,
       later.is_wicket - earlier.is_wicket AS wickets_change
FROM ball_feed later JOIN ball_feed earlier USING (match_id, inning, over_no, ball)
WHERE later.revision = earlier.revision + 1 AND abs(epoch_us(later.sent_at) - epoch_us(earlier.sent_at)) <= 3600000000
