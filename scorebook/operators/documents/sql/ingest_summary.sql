WITH files AS MATERIALIZED {{screened_files}},
winners AS (
    SELECT match_id, drop_no, arg_max(doc, file_name) AS doc FROM files WHERE status = 'good' GROUP BY ALL),
changes AS (
    SELECT drop_no, w.doc, coalesce(lag(w.doc) OVER (PARTITION BY match_id ORDER BY drop_no), r.doc) AS old_doc
    FROM winners w LEFT JOIN raw_matches r USING (match_id)),
drops AS (
    SELECT drop_no, count(*) FILTER (status <> 'ignored') AS files_found,
           count(*) FILTER (status NOT IN ('ignored', 'good')) AS rejected
    FROM files GROUP BY drop_no)
SELECT *,
       (SELECT count(*) FROM changes c WHERE c.drop_no = d.drop_no AND old_doc IS NULL) AS inserted,
       (SELECT count(old_doc) FROM changes c WHERE c.drop_no = d.drop_no) AS matched,
       (SELECT count(*) FROM changes c WHERE c.drop_no = d.drop_no AND old_doc <> doc) AS modified,
       (SELECT count(*) FROM raw_matches)
           + (SELECT count(*) FROM changes c WHERE c.drop_no <= d.drop_no AND old_doc IS NULL) AS store_total
FROM drops d
