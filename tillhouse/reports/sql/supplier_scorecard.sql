WITH names AS (
    SELECT supplier_id, min(supplier_name) AS supplier_name FROM silver_suppliers GROUP BY supplier_id
)
SELECT supplier_id, supplier_name, count(DISTINCT p.product_id) AS products_listed,
       count(DISTINCT l.product_id) AS products_sold, coalesce(sum(line_total), 0)::DECIMAL(38, 2) AS revenue,
       count(*) FILTER (status = 'RETURNED') / nullif(count(order_item_id), 0) AS return_rate
FROM names
LEFT JOIN product_traits p USING (supplier_id)
LEFT JOIN order_lines l ON l.product_id = p.product_id
GROUP BY supplier_id, supplier_name
