WITH RECURSIVE nodes(match_id, path, node) AS (
    SELECT match_id, NULL::VARCHAR, try(doc::JSON) FROM raw_matches WHERE regexp_matches(doc, '^\s*\{')
    UNION ALL
    SELECT match_id,
           CASE WHEN json_type(node) = 'ARRAY' THEN n.path || '[]'
                ELSE concat_ws('.', n.path, CASE WHEN n.path = 'info.players' THEN '*' ELSE child.key END) END,
           child.value
    FROM (SELECT * FROM nodes WHERE json_type(node) IN ('OBJECT', 'ARRAY')) n, json_each(node) child)
SELECT path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            ELSE lower(coalesce(json_type(node), 'null')) END AS json_type,
       count(*) AS value_count, count(DISTINCT match_id) AS document_count
FROM nodes
WHERE path IS NOT NULL
GROUP BY ALL
