SELECT match_id, generate_subscripts(list, 1)::INT AS inning, unnest(list) AS innings
FROM (SELECT match_id, innings -> '$[*]' AS list FROM {{accepted_documents}})
