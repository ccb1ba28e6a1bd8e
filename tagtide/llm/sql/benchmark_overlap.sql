WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION SELECT true, item_id, text FROM benchmark)
), placed AS (
    SELECT is_item, id, text_no, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM (SELECT *, row_number() OVER () AS text_no FROM texts)
), runs AS (
    SELECT is_item, id, n_words, place, list(word) OVER (
        PARTITION BY text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT DISTINCT id AS item_id, run FROM runs WHERE is_item AND len(run) = least(n_words, 10)
), hits AS (
    SELECT r.id, w.item_id::VARCHAR AS item, unnest(range(r.place, r.place + width)) AS place
    FROM runs r
    JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON width <= len(r.run)
    JOIN windows w ON w.run = r.run[1:width]
    WHERE NOT r.is_item
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, coalesce(len(words), 0) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id)
WHERE NOT is_item
