SELECT match_id, drop_no, file_name, doc
FROM {{screened_files}}
WHERE status = 'good'
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY drop_no DESC, file_name DESC) = 1
