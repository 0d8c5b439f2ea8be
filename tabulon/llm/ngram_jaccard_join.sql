WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT n, concat_ws(' ', word, lead(word) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM (SELECT n, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY n ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS MATERIALIZED (
    SELECT n, doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (n) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT DISTINCT a.doc_id AS source, b.doc_id AS target
    FROM (SELECT x.n AS i, y.n AS j, count(*) AS n_common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.n = i JOIN sizes b ON b.n = j
    WHERE a.doc_id <> b.doc_id AND 100 * n_common >= 90 * (a.n_shingles + b.n_shingles - n_common)
), reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT r.doc_id, l.target FROM reached r JOIN links l ON l.source = r.target
)
SELECT doc_id, n_shingles, component_id
FROM sizes LEFT JOIN (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
