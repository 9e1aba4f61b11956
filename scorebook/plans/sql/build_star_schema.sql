WITH teams AS (
    SELECT name, row_number() OVER (ORDER BY name NULLS LAST) AS id
    FROM (SELECT unnest([team1, team2, toss_winner, winner]) AS name FROM cricket_matches
          UNION SELECT unnest([batting_team, bowling_team]) FROM deliveries)),
players AS (
    SELECT name, row_number() OVER (ORDER BY name NULLS LAST) AS id
    FROM (SELECT player_of_match AS name FROM cricket_matches
          UNION SELECT unnest([batter, bowler, non_striker, player_dismissed]) FROM deliveries)),
hosted AS (
    SELECT match_id, season, match_date,
           if(venue IS NULL, 0, dense_rank() OVER (ORDER BY venue NULLS LAST, city NULLS LAST)) AS ground
    FROM cricket_matches)
SELECT delivery_id, match_id, season, match_date, coalesce(ground, 0) AS ground_key,
       coalesce((SELECT id FROM teams WHERE name = batting_team), 0) AS batting_team_key,
       coalesce((SELECT id FROM teams WHERE name = bowling_team), 0) AS bowling_team_key,
       coalesce((SELECT id FROM players WHERE name = batter), 0) AS batter_key,
       coalesce((SELECT id FROM players WHERE name = bowler), 0) AS bowler_key,
       coalesce((SELECT id FROM players WHERE name = non_striker), 0) AS non_striker_key,
       coalesce((SELECT id FROM players WHERE name = player_dismissed), 0) AS player_dismissed_key,
       inning, over_no, ball, batsman_runs, extra_runs, total_runs, is_wicket, dismissal_kind, extra_type
FROM deliveries LEFT JOIN hosted USING (match_id)
