WITH days (dataset, day, row_count) AS (
    SELECT 'orders', order_ts::DATE, count(*) FROM silver_orders WHERE order_ts IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'payments', payment_ts::DATE, count(*) FROM silver_payments GROUP BY ALL
    UNION ALL SELECT 'shipments', shipped_ts::DATE, count(*) FROM silver_shipments GROUP BY ALL
    UNION ALL SELECT 'web_events', event_ts::DATE, count(*) FROM silver_events GROUP BY ALL
),
calendar AS (
    SELECT dataset, unnest(generate_series(min(day), (SELECT max(day) FROM days), INTERVAL 1 DAY))::DATE AS day
    FROM days
    GROUP BY dataset
),
earlier AS (
    SELECT c.dataset, c.day, days.row_count
    FROM calendar c
    JOIN days ON days.dataset = c.dataset AND days.day < c.day AND (c.day - days.day) % 7 = 0
    QUALIFY row_number() OVER (PARTITION BY c.dataset, c.day ORDER BY days.day DESC) <= 4
),
usual AS (SELECT dataset, day, median(row_count::DOUBLE) AS usual_rows FROM earlier GROUP BY ALL HAVING count(*) >= 3),
compared AS (
    SELECT dataset, day, coalesce(days.row_count, 0) AS row_count, usual_rows,
           count(days.row_count) OVER (PARTITION BY dataset ORDER BY day) AS deliveries
    FROM calendar LEFT JOIN days USING (dataset, day) LEFT JOIN usual USING (dataset, day)
)
SELECT dataset, day, row_count, usual_rows,
       CASE WHEN usual_rows IS NULL THEN 'no_history'
            WHEN row_count = 0 AND sum(usual_rows) OVER (PARTITION BY dataset, deliveries, row_count) > 16 THEN 'missing'
            WHEN abs(row_count - usual_rows) <= greatest(0.5 * usual_rows, 4 * sqrt(usual_rows)) THEN 'usual'
            WHEN row_count < usual_rows THEN 'low'
            ELSE 'high'
       END AS verdict
FROM compared
