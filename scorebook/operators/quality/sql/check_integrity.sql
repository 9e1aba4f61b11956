SELECT 'cricket_matches.key' AS rule, count(*) - count(DISTINCT match_id) AS violations FROM cricket_matches
UNION ALL
SELECT 'deliveries.key', count(*) - count(DISTINCT delivery_id) FROM deliveries
UNION ALL
SELECT 'deliveries.orphan', count(*) FROM deliveries ANTI JOIN cricket_matches USING (match_id)
UNION ALL
SELECT 'cricket_matches.' || name, count(*) FILTER (too_long) FROM {{overlong_match_values}} GROUP BY name
UNION ALL
SELECT 'deliveries.' || name, count(*) FILTER (too_long) FROM {{overlong_delivery_values}} GROUP BY name
