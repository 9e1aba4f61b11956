SELECT unnest([1, 2]) AS version, table_name, unnest([row_count, 0]) AS row_count,
       unnest([match_count, 0]) AS match_count
FROM {{load_audit}}
