SELECT *,
       coalesce(extra_type, '') NOT IN ('wides', 'noballs') AS legal,
       is_wicket = 1 AND dismissal_kind NOT IN ('run out', 'retired hurt', 'obstructing the field') AS bowlers_wicket,
       CASE WHEN legal THEN batsman_runs ELSE batsman_runs + extra_runs END AS charged,
       CASE WHEN over_no BETWEEN 0 AND 5 THEN 'powerplay'
            WHEN over_no BETWEEN 6 AND 14 THEN 'middle'
            WHEN over_no BETWEEN 15 AND 19 THEN 'death' END AS phase
FROM deliveries
