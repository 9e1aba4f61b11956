SELECT * EXCLUDE (doc) FROM {{screened_files}}
