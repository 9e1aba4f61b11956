SELECT match_id, inning, coalesce(new_name, team) AS batting_team,
       CASE WHEN batting_team IS NOT DISTINCT FROM team1 THEN team2 ELSE team1 END AS bowling_team
FROM (SELECT match_id, inning, nullif(innings ->> '$.team', '') AS team FROM {{stated_innings}})
JOIN {{build_matches}} USING (match_id)
LEFT JOIN team_aliases ON old_name = team
