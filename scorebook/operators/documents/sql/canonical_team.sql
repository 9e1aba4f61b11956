WITH mentions AS (
    SELECT unnest([team1, team2, toss_winner, winner]) AS raw_name FROM {{stated_matches}}
    UNION ALL
    SELECT innings ->> '$.team' FROM {{stated_innings}})
SELECT raw_name, coalesce(new_name, nullif(raw_name, '')) AS team, count(*) AS mentions
FROM mentions LEFT JOIN team_aliases ON old_name = nullif(raw_name, '')
GROUP BY ALL
