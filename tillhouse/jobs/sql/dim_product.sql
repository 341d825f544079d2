SELECT * FROM silver_products
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY supplier_id DESC, sku DESC, product_name DESC, category DESC, unit_price DESC, unit_cost DESC, active DESC
) = 1
