SELECT match_id,
       try_cast(nullif(info ->> '$.dates[0]', '') AS DATE) AS match_date,
       info ->> '$.season' AS stated_season,
       coalesce(left(nullif(info ->> '$.dates[0]', ''), 4), stated_season) AS season,
       info ->> '$.teams[0]' AS team1,
       info ->> '$.teams[1]' AS team2,
       info ->> '$.toss.winner' AS toss_winner,
       info ->> '$.toss.decision' AS toss_decision,
       info ->> '$.outcome.winner' AS winner,
       try_cast(info ->> '$.outcome.by.runs' AS INT) AS by_runs,
       try_cast(info ->> '$.outcome.by.wickets' AS INT) AS by_wickets,
       info ->> '$.outcome.result' AS stated_result,
       info ->> '$.player_of_match[0]' AS player_of_match,
       info ->> '$.venue' AS venue,
       info ->> '$.city' AS stated_city,
       CASE WHEN regexp_full_match((info -> '$.event.match_number')::VARCHAR, '-?[0-9]+|"[0-9]+"')
            THEN try_cast(info ->> '$.event.match_number' AS INT) END AS match_no,
       info ->> '$.event.stage' AS stage
FROM {{accepted_documents}}
