WITH rates AS (
    SELECT upper(replace(trim(currency, ' '), 'ß', 'SS')) AS currency, rate_date, arg_max(usd_per_unit, rate_id) AS rate
    FROM exchange_rates
    WHERE rate_date IS NOT NULL AND trim(currency, ' ') <> '' AND usd_per_unit > 0
    GROUP BY 1, 2
),
converted AS (
    SELECT sales.*, CASE WHEN sales.currency = 'USD' THEN 1::DECIMAL(12, 6) ELSE rate END AS rate
    FROM (SELECT * FROM sales_rows WHERE order_ts IS NOT NULL) sales
    ASOF LEFT JOIN rates ON sales.currency = rates.currency AND order_ts::DATE >= rate_date
)
SELECT year(order_ts)::INT AS year, month(order_ts)::INT AS month,
       round(coalesce(sum(line_total::DECIMAL(23, 2) * rate), 0), 2)::DECIMAL(38, 2) AS revenue_usd,
       sum(quantity)::BIGINT AS units_sold, count(DISTINCT order_id) AS orders_count,
       count(DISTINCT order_id) FILTER (rate IS NULL) AS unconverted_orders
FROM converted
GROUP BY ALL
ORDER BY year, month
