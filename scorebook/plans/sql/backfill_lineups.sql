WITH lists AS (
    SELECT match_id, nullif(unnest(json_keys(players)), '') AS spelled, unnest(players -> '$.*') AS names
    FROM (SELECT match_id, try(doc -> '$.info.players') AS players FROM raw_matches)
    WHERE json_type(players) = 'OBJECT'),
listed AS (
    SELECT match_id, coalesce(new_name, spelled) AS team, unnest(names ->> '$[*]') AS player,
           generate_subscripts(names ->> '$[*]', 1)::INT AS place
    FROM lists LEFT JOIN team_aliases ON old_name = spelled),
active AS (
    SELECT DISTINCT match_id, unnest([batter, non_striker, bowler]) AS player, true AS seen FROM {{stated_balls}})
SELECT match_id, team, player, min(place) AS list_position, season, coalesce(seen, false) AS took_part
FROM listed JOIN {{rebuilt_matches}} USING (match_id) LEFT JOIN active USING (match_id, player)
WHERE player <> ''
GROUP BY ALL
