SELECT drop_no, file_name, match_id, doc,
       CASE WHEN NOT ends_with(file_name, '.json') THEN 'ignored'
            WHEN match_id IS NULL THEN 'bad_name'
            WHEN NOT json_valid(doc) THEN 'bad_json'
            WHEN NOT regexp_matches(doc, '^\s*\{') THEN 'not_object'
            ELSE 'good' END AS status
FROM match_files JOIN {{match_id_from_filename}} USING (drop_no, file_name)
