SELECT match_id, season, stage, team, coalesce(team = winner, false)::INT AS won,
       greatest(2 * won, coalesce(winner IS NULL OR result_type IN ('tie', 'no result'), false)::INT) AS points
FROM (SELECT *, unnest([team1, team2]) AS team FROM cricket_matches)
