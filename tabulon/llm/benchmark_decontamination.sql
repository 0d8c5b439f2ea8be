WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS n, is_item, doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id, text FROM documents
          UNION ALL BY NAME SELECT true AS is_item, item_id, text FROM benchmark)
), ahead AS (
    SELECT n, is_item, item_id, n_words, place,
           list(word) OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT n, is_item, item_id, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM texts)
), hits AS (
    SELECT d.n, i.item_id, unnest(range(d.place, d.place + len(i.run))) AS place
    FROM (SELECT n, place, run[:width] AS run
          FROM ahead JOIN (SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item) ON width <= len(run)
          WHERE NOT is_item) d
    JOIN (SELECT item_id, run FROM ahead WHERE is_item AND len(run) = least(n_words, 13)) i USING (run)
), totals AS (
    SELECT n, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY n
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN totals USING (n)
WHERE NOT is_item
