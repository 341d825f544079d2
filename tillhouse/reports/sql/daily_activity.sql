SELECT strftime(date, '%Y%m%d')::INT AS date_key, isodow(date) >= 6 AS is_weekend,
       (SELECT count(*) FROM silver_orders WHERE order_ts::DATE = date) AS orders_count,
       (SELECT coalesce(sum(line_total), 0)::DECIMAL(38, 2) FROM order_lines WHERE order_ts::DATE = date) AS revenue,
       (SELECT count(*) FROM silver_payments WHERE payment_ts::DATE = date) AS payment_rows,
       (SELECT count(*) FROM silver_shipments WHERE shipped_ts::DATE = date) AS shipment_rows,
       (SELECT count(*) FROM silver_events WHERE event_ts::DATE = date) AS event_rows
FROM active_dates
