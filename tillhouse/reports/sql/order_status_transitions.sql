WITH states AS (
    SELECT DISTINCT order_id, change_id, op, epoch_us(changed_at) AS changed, epoch_us(order_ts) AS placed,
           if(op = 'D', '(deleted)', upper(replace(trim(status, ' '), 'ß', 'SS'))) AS status
    FROM order_changes
    UNION ALL
    SELECT order_id, NULL, NULL, NULL, epoch_us(order_ts), status FROM silver_orders
),
moves AS (
    SELECT lag(status, 1, '(new)') OVER log AS from_status, status AS to_status,
           (changed - if(op = 'D', lag(placed) OVER log, placed)) / 3600e6 AS age, change_id
    FROM states
    WINDOW log AS (PARTITION BY order_id ORDER BY change_id NULLS FIRST)
)
SELECT from_status, to_status, count(*) AS changes, avg(age) AS mean_order_age_hours
FROM moves
WHERE change_id IS NOT NULL
GROUP BY ALL
