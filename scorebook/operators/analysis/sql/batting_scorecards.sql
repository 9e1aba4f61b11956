WITH ends AS (SELECT *, unnest([batter, non_striker]) AS player, unnest([true, false]) AS facing FROM deliveries),
lines AS (
    SELECT match_id, inning, player,
           row_number() OVER (PARTITION BY match_id, inning ORDER BY min((delivery_id, NOT facing)))
               AS batting_position,
           coalesce(sum(batsman_runs) FILTER (facing), 0)::BIGINT AS runs, count(*) FILTER (facing) AS balls_faced,
           count(*) FILTER (facing AND batsman_runs = 4) AS fours,
           count(*) FILTER (facing AND batsman_runs = 6) AS sixes
    FROM ends WHERE player IS NOT NULL GROUP BY match_id, inning, player),
outs AS (
    SELECT DISTINCT ON (match_id, inning, player) match_id, inning, player_dismissed AS player, delivery_id,
           dismissal_kind, CASE WHEN bowlers_wicket THEN bowler END AS dismissed_by
    FROM {{scored_deliveries}} ORDER BY delivery_id)
SELECT lines.*, delivery_id IS NOT NULL AS is_out, dismissal_kind, dismissed_by
FROM lines LEFT JOIN outs USING (match_id, inning, player)
