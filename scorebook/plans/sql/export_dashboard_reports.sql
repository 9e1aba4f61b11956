SELECT view_name, unnest(['parquet', 'csv']) AS file_format, row_count, null_cells FROM {{report_sizes}}
