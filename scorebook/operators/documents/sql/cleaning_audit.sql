WITH comparisons AS (
    SELECT match_id,
           unnest(['team', 'team', 'team', 'team', 'season', 'city']) AS rule,
           unnest([s.team1, s.team2, s.toss_winner, s.winner, stated_season, stated_city]) AS raw_value,
           unnest([c.team1, c.team2, c.toss_winner, c.winner, c.season, city]) AS clean_value
    FROM {{stated_matches}} s JOIN {{build_matches}} c USING (match_id))
SELECT rule, raw_value, clean_value, count(DISTINCT match_id) AS match_count
FROM comparisons
WHERE raw_value IS DISTINCT FROM clean_value
GROUP BY ALL
