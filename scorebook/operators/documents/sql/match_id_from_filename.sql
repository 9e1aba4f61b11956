SELECT drop_no, file_name,
       CASE WHEN regexp_full_match(file_name, '[0-9]{1,18}\.json') THEN split_part(file_name, '.', 1)::BIGINT END
           AS match_id
FROM match_files
