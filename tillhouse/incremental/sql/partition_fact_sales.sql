SELECT strftime(order_ts, '%Y%m')::INT AS month_key, count(*) AS row_count,
       min(strftime(order_ts, '%Y%m%d')::INT) AS first_date_key,
       max(strftime(order_ts, '%Y%m%d')::INT) AS last_date_key,
       coalesce(sum(line_total), 0)::DECIMAL(38, 2) AS revenue
FROM sales_rows
GROUP BY ALL
