SELECT DISTINCT * FROM ball_feed WHERE revision = 0 AND bowled_at IS NOT NULL
