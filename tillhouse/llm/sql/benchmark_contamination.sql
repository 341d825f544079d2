WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
placed AS (SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS next
    FROM placed
),
windows AS (SELECT id AS item_id, word, next FROM ahead WHERE is_item AND len(next) = least(n_words, 13)),
hits AS (
    SELECT d.id, w.item_id, unnest(range(d.place, d.place + len(w.next))) AS place
    FROM ahead d JOIN windows w ON d.word = w.word AND d.next[:len(w.next)] = w.next
    WHERE NOT d.is_item
),
counted AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN counted USING (id)
WHERE NOT is_item
