WITH RECURSIVE links AS (
    SELECT batter AS player, non_striker AS partner FROM deliveries UNION SELECT non_striker, batter FROM deliveries),
players AS (SELECT player, count(*) FILTER (partner <> player) AS partner_count FROM links WHERE player IS NOT NULL
      GROUP BY player),
reach(origin, player) AS (
    SELECT player, player FROM players WHERE player NOT IN (SELECT player FROM links WHERE partner < player)
    UNION
    SELECT origin, partner FROM reach JOIN links USING (player) WHERE partner > origin),
named AS (SELECT player, min(origin) AS group_name FROM reach GROUP BY player)
SELECT player, group_name, count(*) OVER (PARTITION BY group_name) AS group_size, partner_count
FROM named JOIN players USING (player)
