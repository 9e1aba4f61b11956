SELECT match_id, season, match_date,
       coalesce(a1.new_name, nullif(m.team1, '')) AS team1,
       coalesce(a2.new_name, nullif(m.team2, '')) AS team2,
       coalesce(a3.new_name, nullif(m.toss_winner, '')) AS toss_winner,
       toss_decision,
       coalesce(a4.new_name, nullif(m.winner, '')) AS winner,
       CASE WHEN by_runs IS NOT NULL THEN 'runs'
            WHEN by_wickets IS NOT NULL THEN 'wickets'
            WHEN stated_result IS NOT NULL THEN stated_result
            WHEN m.winner <> '' THEN 'normal'
            ELSE 'no result' END AS result_type,
       coalesce(by_runs, by_wickets) AS result_margin,
       player_of_match, m.venue, city, match_no, stage
FROM {{stated_matches}} m
JOIN {{fill_city}} USING (match_id)
LEFT JOIN team_aliases a1 ON a1.old_name = nullif(m.team1, '')
LEFT JOIN team_aliases a2 ON a2.old_name = nullif(m.team2, '')
LEFT JOIN team_aliases a3 ON a3.old_name = nullif(m.toss_winner, '')
LEFT JOIN team_aliases a4 ON a4.old_name = nullif(m.winner, '')
