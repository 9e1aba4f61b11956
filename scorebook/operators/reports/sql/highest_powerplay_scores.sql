SELECT season, match_date, match_id, inning, batting_team, bowling_team, sum(total_runs)::BIGINT AS powerplay_runs,
       sum(is_wicket)::BIGINT AS powerplay_wickets, venue, city
FROM {{scored_deliveries}} JOIN cricket_matches USING (match_id)
WHERE phase = 'powerplay' GROUP BY ALL
