SELECT venue, city,
       round(10000 * won_batting_first / nullif(won_batting_first + won_chasing, 0)) / 100 AS defend_share,
       round(10000 * won_chasing / nullif(won_batting_first + won_chasing, 0)) / 100 AS chase_share,
       CASE sign(won_batting_first - won_chasing) WHEN 1 THEN 'defending' WHEN -1 THEN 'chasing' ELSE 'neutral' END
           AS bias
FROM {{ground_results}}
