WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM folded_documents
), shingled AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[place:place + 3], ' ')
                   FOR place IN generate_series(1, greatest(len(words) - 3, 1))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), set_sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM worded LEFT JOIN shingled USING (doc_id)
    GROUP BY doc_id
), shared_counts AS (
    SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS shared
    FROM shingled one
    JOIN shingled other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY ALL
), similar_pairs AS MATERIALIZED (
    SELECT a, b
    FROM shared_counts JOIN set_sizes one ON one.doc_id = a JOIN set_sizes other ON other.doc_id = b
    WHERE 100 * shared >= 85 * (one.size + other.size - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM set_sizes
    UNION
    SELECT doc_id, b FROM reachable JOIN similar_pairs ON a = reached
)
SELECT doc_id,
       size AS n_shingles,
       (SELECT min(reached) FROM reachable WHERE doc_id = set_sizes.doc_id) AS component_id
FROM set_sizes
