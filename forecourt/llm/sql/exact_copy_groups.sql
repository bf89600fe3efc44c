SELECT doc_id, first_value(doc_id) OVER by_merit AS keep_id, count(*) OVER (PARTITION BY compact) AS group_size,
       row_number() OVER by_merit = 1 AS kept, sha256(compact) AS text_sha256
FROM (SELECT doc_id, length(coalesce(text, '')) AS characters,
             regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS compact
      FROM documents)
WINDOW by_merit AS (PARTITION BY compact ORDER BY characters DESC, doc_id NULLS LAST)
