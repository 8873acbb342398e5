-- Compares every two documents that share a shingle, so it only suits small tables.
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS n_shingles, shingles
    FROM (
        SELECT doc_id, if(
            len(words) < 2, words,
            list_distinct(list_transform(list_zip(words[:-2], words[2:]), lambda pair: pair[1] || ' ' || pair[2]))
        ) AS shingles
        FROM worded
    )
), postings AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT x.doc_id AS a, y.doc_id AS b
    FROM postings x JOIN postings y USING (shingle)
    GROUP BY a, b, x.n_shingles, y.n_shingles
    HAVING 100 * count(*) >= 80 * (x.n_shingles + y.n_shingles - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
