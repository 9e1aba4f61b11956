SELECT season, entry.key AS extra_kind, count(*) AS delivery_count,
       sum(CASE WHEN regexp_full_match(entry.value ->> '$',
               '[0-9]+') THEN (entry.value ->> '$')::BIGINT ELSE 0 END)::BIGINT
           AS extra_runs,
       count(*) FILTER (entry.key <> extra_type) AS not_listed_first
FROM (SELECT * FROM {{stated_balls}} JOIN {{stated_matches}} USING (match_id) WHERE extra_type IS NOT NULL),
     json_each(extras) entry
GROUP BY ALL
