WITH totals AS (SELECT count(*) AS played, count(*) FILTER (toss_winner = winner) AS won FROM cricket_matches)
SELECT outcome, match_count, round(10000 * match_count / nullif(played, 0)) / 100 AS share_pct
FROM (SELECT played, unnest(['Toss Winner Won Match', 'Toss Winner Lost Match']) AS outcome,
             unnest([won, played - won]) AS match_count
      FROM totals)
