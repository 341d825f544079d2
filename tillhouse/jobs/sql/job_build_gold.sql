SELECT table_name, row_count,
       strftime(first_date, '%Y%m%d')::INT AS min_date_key, strftime(last_date, '%Y%m%d')::INT AS max_date_key
FROM gold_sizes
