SELECT row_number() OVER (ORDER BY match_id, place) AS delivery_id, match_id, inning, over_no, ball
FROM {{stated_balls}}
