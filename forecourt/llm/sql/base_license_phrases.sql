-- with: lowered_documents
WITH worded AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM lowered_documents
), places AS (
    SELECT doc_id, place,
           CASE WHEN three = 'cc by nc' THEN 'cc-by-nc'
                WHEN three = 'under the mit' AND fourth = 'license' THEN 'mit'
                WHEN three = 'apache license version' AND fourth = '2' THEN 'apache-2' END AS label
    FROM (SELECT doc_id, place, lead(word, 3) OVER in_order AS fourth,
                 word || ' ' || lead(word, 1) OVER in_order || ' ' || lead(word, 2) OVER in_order AS three
          FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded)
          WINDOW in_order AS (PARTITION BY doc_id ORDER BY place))
)
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id FROM worded) LEFT JOIN places USING (doc_id)
GROUP BY doc_id
