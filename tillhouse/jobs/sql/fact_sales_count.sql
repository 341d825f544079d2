SELECT count(*) AS fact_sales_rows FROM sales_rows
