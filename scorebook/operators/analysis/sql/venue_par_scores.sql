WITH scores AS (
    SELECT match_id, venue, match_date, first_innings_score
    FROM cricket_matches JOIN {{first_innings_scores}} USING (match_id)
    WHERE venue IS NOT NULL AND match_date IS NOT NULL)
SELECT s.*, count(past.match_id) AS prior_matches,
       round(10 * sum(past.first_innings_score) / count(past.match_id)) / 10 AS par_score
FROM scores s LEFT JOIN scores past ON past.venue = s.venue AND s.match_date - past.match_date BETWEEN 1 AND 730
GROUP BY ALL
