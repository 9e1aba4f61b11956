WITH objects AS (
    SELECT match_id, CASE WHEN json_valid(doc) AND regexp_matches(doc, '^\s*\{') THEN doc END AS doc FROM raw_matches),
parts AS (SELECT *, to_json(doc -> '$.innings[*].overs[*].deliveries[*]') AS balls FROM objects),
shapes AS (
    SELECT match_id, doc IS NULL AS unreadable, nullif(doc ->> '$.info.dates[0]', '') AS first_day,
           list_concat(
               json_type(doc, ['$.info', '$.info.toss', '$.info.event', '$.info.outcome', '$.info.outcome.by']),
               json_type(doc, '$.innings[*]'), json_type(doc, '$.innings[*].overs[*]'),
               json_type(balls, '$[*]'), json_type(balls, '$[*].runs'), json_type(balls, '$[*].extras'),
               json_type(balls, '$[*].wickets[*]'), json_type(balls, '$[*].wickets[*].fielders[*]')) AS objects,
           list_concat(
               json_type(doc, ['$.info.dates', '$.info.teams', '$.info.player_of_match', '$.innings']),
               json_type(doc, '$.innings[*].overs'), json_type(doc, '$.innings[*].overs[*].deliveries'),
               json_type(balls, '$[*].wickets'), json_type(balls, '$[*].wickets[*].fielders')) AS lists,
           list_concat(
               doc -> ['$.info.outcome.by.runs', '$.info.outcome.by.wickets'], doc -> '$.innings[*].overs[*].over',
               balls -> '$[*].runs.batter', balls -> '$[*].runs.extras', balls -> '$[*].runs.total')::VARCHAR[]
                   AS numbers
    FROM parts),
verdicts AS (
    SELECT match_id,
           CASE WHEN unreadable THEN 'bad_json'
                WHEN NOT objects <@ ['OBJECT', 'NULL'] OR NOT lists <@ ['ARRAY', 'NULL'] OR len(list_filter(numbers,
                    lambda n: n <> 'null'
                        AND NOT (regexp_full_match(n, '-?\d+') AND try_cast(n AS INT) IS NOT NULL))) > 0
                    THEN 'bad_type'
                WHEN first_day IS DISTINCT FROM strftime(try_cast(first_day AS DATE), '%Y-%m-%d')
                     OR NOT regexp_full_match(first_day, '\d{4}-\d\d-\d\d') OR first_day < '0001' THEN 'bad_date' END
                         AS reason
    FROM shapes)
SELECT match_id, reason FROM verdicts WHERE reason IS NOT NULL
