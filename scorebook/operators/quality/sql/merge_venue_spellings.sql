WITH RECURSIVE venues AS (
    SELECT venue, count(*) AS match_count,
           regexp_replace(lower(split_part(venue, ',', 1)), '[^\p{L}\p{Nd}]', '', 'g') AS form
    FROM cricket_matches WHERE venue IS NOT NULL GROUP BY venue),
shortened AS (
    SELECT venue, place, left(form, place - 1) || substr(form, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(form))) AS place FROM venues)),
one_way(a, b) AS (
    SELECT x.venue, y.venue FROM shortened x JOIN shortened y USING (place, rest)
    UNION
    SELECT x.venue, y.venue FROM shortened x JOIN venues y ON y.form = x.rest AND y.form <> ''),
links AS (SELECT a, b FROM one_way UNION SELECT b, a FROM one_way),
reach(venue, member) AS (SELECT venue, venue FROM venues UNION SELECT venue, b FROM reach JOIN links ON a = member)
SELECT v.venue, v.match_count, first(m.venue ORDER BY m.match_count DESC, m.venue) AS canonical_venue,
       sum(m.match_count)::BIGINT AS group_matches
FROM venues v JOIN reach USING (venue) JOIN venues m ON m.venue = member
GROUP BY ALL
