SELECT match_id,
       make_timestamp((floor(epoch_us(bowled_at) / 600000000)::BIGINT - steps_back) * 600000000) AS window_start,
       count(*) AS balls, sum(coalesce(total_runs, 0))::BIGINT AS runs, sum(is_wicket)::BIGINT AS wickets,
       count(*) FILTER (epoch_us(sent_at) - epoch_us(bowled_at) > 600000000) AS late_balls
FROM (SELECT *, unnest([0, 1, 2]) AS steps_back FROM {{first_reports}})
GROUP BY ALL
