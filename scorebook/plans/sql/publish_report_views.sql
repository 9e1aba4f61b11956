SELECT view_name, row_count, column_names FROM {{report_sizes}}
