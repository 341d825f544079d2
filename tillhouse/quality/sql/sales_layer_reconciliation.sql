WITH in_fact AS (
    SELECT order_item_id, count(*) AS copies, sum(line_total) AS revenue, max(order_ts) AS order_ts
    FROM sales_rows
    GROUP BY order_item_id
),
items AS (
    SELECT copies, revenue, quantity * unit_price::DECIMAL(23, 2) AS line_total,
           CASE WHEN copies IS NULL THEN 'no_order'
                WHEN copies > 1 THEN 'repeated_product'
                WHEN NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id) THEN 'no_product'
                WHEN order_ts IS NULL THEN 'no_date'
                ELSE 'clean' END AS outcome
    FROM order_items i LEFT JOIN in_fact USING (order_item_id)
)
SELECT outcome, count(*) AS item_rows, coalesce(sum(line_total), 0)::DECIMAL(38, 2) AS item_revenue,
       coalesce(sum(copies), 0)::BIGINT AS fact_rows, coalesce(sum(revenue), 0)::DECIMAL(38, 2) AS fact_revenue
FROM items
GROUP BY outcome
