WITH reports(view_name, filled) AS (
    SELECT 'vw_team_performance', to_json(filled)
    FROM (SELECT count(*), count(COLUMNS(*)) FROM {{team_performance}}) filled
    UNION ALL
    SELECT 'vw_toss_impact', to_json(filled) FROM (SELECT count(*), count(COLUMNS(*)) FROM {{toss_impact}}) filled
    UNION ALL
    SELECT 'vw_orange_cap', to_json(filled) FROM (SELECT count(*), count(COLUMNS(*)) FROM {{orange_cap}}) filled
    UNION ALL
    SELECT 'vw_purple_cap', to_json(filled) FROM (SELECT count(*), count(COLUMNS(*)) FROM {{purple_cap}}) filled
    UNION ALL
    SELECT 'vw_venue_insights', to_json(filled) FROM (SELECT count(*), count(COLUMNS(*)) FROM {{venue_insights}}) filled
    UNION ALL
    SELECT 'vw_season_trends', to_json(filled) FROM (SELECT count(*), count(COLUMNS(*)) FROM {{season_trends}}) filled
    UNION ALL
    SELECT 'vw_finals_summary', to_json(filled) FROM (SELECT count(*), count(COLUMNS(*)) FROM {{finals_summary}}) filled
    UNION ALL
    SELECT 'vw_champion_league_positions', to_json(filled)
    FROM (SELECT count(*), count(COLUMNS(*)) FROM {{champion_league_positions}}) filled
    UNION ALL
    SELECT 'vw_orange_cap_by_season', to_json(filled)
    FROM (SELECT count(*), count(COLUMNS(*)) FROM {{orange_cap_by_season}}) filled
    UNION ALL
    SELECT 'vw_purple_cap_by_season', to_json(filled)
    FROM (SELECT count(*), count(COLUMNS(*)) FROM {{purple_cap_by_season}}) filled
    UNION ALL
    SELECT 'vw_finals_target_analysis', to_json(filled)
    FROM (SELECT count(*), count(COLUMNS(*)) FROM {{finals_target_analysis}}) filled
    UNION ALL
    SELECT 'vw_highest_powerplay_scores', to_json(filled)
    FROM (SELECT count(*), count(COLUMNS(*)) FROM {{highest_powerplay_scores}}) filled
    UNION ALL
    SELECT 'vw_powerplay_batting_stats', to_json(filled)
    FROM (SELECT count(*), count(COLUMNS(*)) FROM {{powerplay_batting_stats}}) filled
    UNION ALL
    SELECT 'vw_powerplay_bowling_stats', to_json(filled)
    FROM (SELECT count(*), count(COLUMNS(*)) FROM {{powerplay_bowling_stats}}) filled
    UNION ALL
    SELECT 'vw_death_overs_batting_stats', to_json(filled)
    FROM (SELECT count(*), count(COLUMNS(*)) FROM {{death_overs_batting_stats}}) filled
    UNION ALL
    SELECT 'vw_death_overs_bowling_stats', to_json(filled)
    FROM (SELECT count(*), count(COLUMNS(*)) FROM {{death_overs_bowling_stats}}) filled),
counted AS (SELECT view_name, json_keys(filled) AS names, (filled ->> '$.*')::BIGINT[] AS counts FROM reports)
SELECT view_name, counts[1] AS row_count, array_to_string(names[2:], ',') AS column_names,
       (counts[1] * len(counts) - list_sum(counts))::BIGINT AS null_cells
FROM counted
