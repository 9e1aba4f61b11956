WITH overs AS (
    SELECT match_id, inning, generate_subscripts(list, 1) AS over_place, unnest(list) AS one_over
    FROM (SELECT match_id, inning, innings -> '$.overs[*]' AS list FROM {{stated_innings}})),
balls AS (
    SELECT match_id, inning, over_place, over_no, generate_subscripts(list, 1)::INT AS ball, unnest(list) AS delivery
    FROM (SELECT match_id, inning, over_place, try_cast(one_over ->> '$.over' AS INT) AS over_no,
                 one_over -> '$.deliveries[*]' AS list
          FROM overs))
SELECT match_id, inning, over_no, ball,
       row_number() OVER (PARTITION BY match_id ORDER BY inning, over_place, ball)::INT AS place,
       delivery ->> '$.batter' AS batter,
       delivery ->> '$.bowler' AS bowler,
       delivery ->> '$.non_striker' AS non_striker,
       coalesce(try_cast(delivery ->> '$.runs.batter' AS INT), 0) AS batsman_runs,
       coalesce(try_cast(delivery ->> '$.runs.extras' AS INT), 0) AS extra_runs,
       coalesce(try_cast(delivery ->> '$.runs.total' AS INT), 0) AS total_runs,
       coalesce(json_array_length(delivery, '$.wickets') > 0, false)::INT AS is_wicket,
       delivery ->> '$.wickets[0].kind' AS dismissal_kind,
       delivery ->> '$.wickets[0].player_out' AS player_dismissed,
       CASE WHEN json_array_length(delivery, '$.wickets[0].fielders') > 0 THEN coalesce(array_to_string(
           list_filter(delivery ->> '$.wickets[0].fielders[*].name', lambda name: name <> ''), ', '), '') END
               AS fielder,
       json_keys(delivery, '$.extras')[1] AS extra_type,
       delivery -> '$.extras' AS extras
FROM balls
