WITH RECURSIVE renames AS (SELECT * FROM team_aliases WHERE old_name <> new_name),
resolved(name, current_name, rename_count) AS (
    SELECT DISTINCT new_name, new_name, 0::BIGINT FROM team_aliases WHERE new_name NOT IN (SELECT old_name FROM renames)
    UNION ALL
    SELECT old_name, current_name, rename_count + 1 FROM resolved JOIN renames ON new_name = name)
SELECT old_name, current_name, rename_count, name IS NULL AS in_loop
FROM team_aliases LEFT JOIN resolved ON name = old_name
