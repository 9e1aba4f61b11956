WITH texts AS MATERIALIZED (
  SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
  FROM documents
), words AS (
  SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
  SELECT *, CASE WHEN place + 12 <= n_words THEN
    string_agg(word, ' ') OVER (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
  END AS phrase
  FROM words
), judged AS (
  SELECT *, phrase IS NOT NULL AND coalesce(doc_id > min(doc_id) OVER (PARTITION BY phrase), false) AS seen FROM windows
), marked AS (
  SELECT *, bool_or(seen) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
), totals AS (
  SELECT row_no, count(*) FILTER (removed) AS n_removed,
         string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
  FROM marked GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_removed, 0) AS n_removed, sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_no)
