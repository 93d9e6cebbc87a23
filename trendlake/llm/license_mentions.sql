-- Each document's words, and the places where they name a license outright.
WITH texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, start,
           CASE concat_ws(' ', word, lead(word) OVER in_text)
               WHEN 'apache license' THEN 'apache'
               WHEN 'cc by' THEN 'cc-by'
               WHEN 'mit license' THEN 'mit'
               WHEN 'gnu general' THEN
                   if(lead(word, 2) OVER in_text = 'public' AND lead(word, 3) OVER in_text = 'license', 'gpl', NULL)
           END AS label
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM texts)
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY start)
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN (SELECT * FROM places WHERE label IS NOT NULL) USING (doc_id)
GROUP BY doc_id, len(words)
