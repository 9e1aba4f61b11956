SELECT DISTINCT ON (match_id, inning, over_no, ball) * EXCLUDE (sent_at) FROM ball_feed
ORDER BY revision DESC, message_id DESC
