WITH members AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       count(*) / a.baskets AS confidence_ab, count(*) / b.baskets AS confidence_ba,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM members) / (a.baskets::DOUBLE * b.baskets) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 3
