WITH roles AS (
    SELECT match_id, match_date, unnest([batter, non_striker, bowler]) AS player,
           unnest([batting_team, batting_team, bowling_team]) AS side
    FROM deliveries JOIN cricket_matches USING (match_id) WHERE match_date IS NOT NULL),
games AS (SELECT player, match_id, match_date, min(side) AS team FROM roles
      WHERE player IS NOT NULL AND side IS NOT NULL GROUP BY ALL),
moves AS (SELECT *, team IS DISTINCT FROM lag(team) OVER (PARTITION BY player ORDER BY match_date, match_id) AS moved
      FROM games),
numbered AS (SELECT *, count(*) FILTER (moved) OVER (PARTITION BY player ORDER BY match_date, match_id) AS spell_no
      FROM moves)
SELECT player, spell_no, team, min(match_date) AS valid_from,
       lead(min(match_date)) OVER (PARTITION BY player ORDER BY spell_no) AS valid_to, count(*) AS match_count
FROM numbered GROUP BY player, spell_no, team
