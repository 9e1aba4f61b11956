WITH credits AS (
    SELECT unnest(list_filter(list_distinct(string_split(fielder, ', ')), lambda name: name <> '')) AS player,
           dismissal_kind
    FROM deliveries WHERE is_wicket = 1 AND dismissal_kind IN ('caught', 'stumped', 'run out')
    UNION ALL
    SELECT bowler, 'caught' FROM deliveries
    WHERE is_wicket = 1 AND dismissal_kind = 'caught and bowled' AND bowler IS NOT NULL)
SELECT player, count(*) FILTER (dismissal_kind = 'caught') AS catches,
       count(*) FILTER (dismissal_kind = 'stumped') AS stumpings,
       count(*) FILTER (dismissal_kind = 'run out') AS run_outs, count(*) AS total_dismissals
FROM credits GROUP BY player
