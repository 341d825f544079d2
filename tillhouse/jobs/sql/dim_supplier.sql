SELECT * FROM silver_suppliers
QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY supplier_name DESC, country DESC, created_at DESC) = 1
