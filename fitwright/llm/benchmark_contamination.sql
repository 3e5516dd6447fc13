WITH texts AS (
    SELECT is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id::VARCHAR AS item_id, least(len(words), 10) AS size,
           unnest(list_transform(range(1, len(words) - size + 2),
                                 lambda place: array_to_string(words[place:place + size - 1], ' '))) AS run
    FROM texts
    WHERE is_item AND len(words) > 0
), placed AS (
    SELECT id AS doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts WHERE NOT is_item
), ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), runs AS (
    SELECT doc_id, place, size, array_to_string(words[1:size], ' ') AS run
    FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit FROM runs JOIN windows USING (size, run)
), found AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, found.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN found ON id = doc_id
WHERE NOT is_item
