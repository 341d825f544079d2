WITH members AS (
    SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
),
threshold AS (
    SELECT greatest(5, ceil(count(DISTINCT order_id) / 10000)) AS least FROM members
),
pairs AS (
    SELECT order_id, [a.product_id, b.product_id] AS ids
    FROM members a JOIN members b USING (order_id) WHERE b.product_id > a.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= (SELECT least FROM threshold)
),
triples AS (
    SELECT order_id, list_append(s.ids, product_id) AS ids
    FROM pairs s JOIN members USING (order_id) WHERE product_id > s.ids[2]
    QUALIFY count(*) OVER (PARTITION BY s.ids, product_id) >= (SELECT least FROM threshold)
),
quadruples AS (
    SELECT order_id, list_append(s.ids, product_id) AS ids
    FROM triples s JOIN members USING (order_id) WHERE product_id > s.ids[3]
    QUALIFY count(*) OVER (PARTITION BY s.ids, product_id) >= (SELECT least FROM threshold)
)
SELECT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, count(*) AS baskets
FROM (SELECT * FROM pairs UNION ALL SELECT * FROM triples UNION ALL SELECT * FROM quadruples)
GROUP BY ids
