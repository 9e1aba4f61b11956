WITH boards AS (
    SELECT 'batting' AS board, batter AS player, matches_played, total_runs AS tally FROM {{orange_cap}}
    UNION ALL
    SELECT 'bowling', bowler, matches_played, wickets FROM {{purple_cap}})
SELECT * FROM (VALUES ('OV'), ('el'), ('É')) searches(search_text) JOIN boards
           ON contains(lower(player), lower(search_text))
