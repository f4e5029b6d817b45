WITH document_words AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM folded_documents
), item_words AS (
    SELECT item_id::VARCHAR AS item,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark
), item_windows AS (
    SELECT item, width,
           unnest([array_to_string(words[place:place + width - 1], ' ')
                   FOR place IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM item_words
    WHERE len(words) > 0
), document_windows AS (
    SELECT doc_id, width,
           unnest(generate_series(1, len(words) - width + 1)) AS first_word,
           unnest([array_to_string(words[place:place + width - 1], ' ')
                   FOR place IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM document_words JOIN (SELECT DISTINCT width FROM item_windows) ON len(words) >= width
), hit_words AS (
    SELECT doc_id, item, unnest(range(first_word, first_word + width)) AS word_no
    FROM document_windows JOIN item_windows USING (width, phrase)
), hit_totals AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM hit_words
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hit_totals.n_hit IS NOT NULL AS contaminated
FROM document_words LEFT JOIN hit_totals USING (doc_id)
