SELECT match_id, drop_no, file_name, coalesce(f.doc, r.doc) AS doc
FROM main.raw_matches r FULL JOIN {{winning_files}} f USING (match_id)
