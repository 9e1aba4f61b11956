WITH accepted AS MATERIALIZED (SELECT * FROM raw_matches ANTI JOIN {{reject_bad_documents}} USING (match_id) OFFSET 0)
SELECT match_id, try(doc -> '$.info') AS info, try(doc -> '$.innings') AS innings FROM accepted
